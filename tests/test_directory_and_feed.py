"""Directory of municipalities, feed conflicts and counts by delivery against plain Python."""

from collections import Counter, defaultdict

import pytest

from postalytics import schemas as S
from postalytics.functions.postal import department_of_value
from postalytics.functions.text import normalize_name_value
from postalytics.operators import changes, directory, refine
from postalytics.plans import changes as plans
from postalytics.plans import departments, storage


def _by_entry(spark, folder):
    """Distinct effective changes per entry key, in order of event time."""
    feed = {r.change_id: r for r in spark.read.parquet(f"{folder}/locality_changes.parquet").collect()}
    out = defaultdict(list)
    for r in feed.values():
        kind = (r.change_type or "").strip().lower()
        if kind in ("add", "update", "remove"):
            out[tuple(r[k] for k in S.ENTRY_KEY)].append((r.changed_at or r.delivered_at, r.change_id, kind, r.delivery_id))
    return {k: sorted(v) for k, v in out.items()}, sorted({r.delivery_id for r in feed.values()})


@pytest.mark.parametrize("partitions", [None, 23])
def test_conflicts(spark, mid_dir, partitions):
    base = departments._localities(spark, mid_dir)
    present = {tuple(r[k] for k in S.ENTRY_KEY) for r in base.collect()}
    expected = set()
    for key, steps in _by_entry(spark, mid_dir)[0].items():
        exists = key in present
        for _, number, kind, _ in steps:
            if (kind == "add") == exists:
                expected.add((number, "already_exists" if exists else "missing"))
            exists = kind != "remove"
    got = changes.conflicts(base, spark.read.parquet(f"{mid_dir}/locality_changes.parquet"), partitions).collect()
    assert len(got) == len(expected) > 0
    assert {(r.change_id, r.conflict) for r in got} == expected


def test_counts_by_delivery(spark, mid_dir):
    base = Counter(tuple(r[k] for k in S.ENTRY_KEY) for r in departments._localities(spark, mid_dir).collect())
    entries, deliveries = _by_entry(spark, mid_dir)
    expected = {}
    for d in deliveries:
        now = dict(base)
        for key, steps in entries.items():
            if known := [s for s in steps if s[3] <= d]:
                now[key] = int(known[-1][2] != "remove")
        counts = Counter()
        for key, n in now.items():
            counts[department_of_value(key[1])] += n
        expected |= {(d, dept): n for dept, n in counts.items() if n}
    got = plans.department_counts_by_delivery(spark, mid_dir).collect()
    assert len(got) == len(expected) and {tuple(r)[:2]: r[2] for r in got} == expected


def test_directory_reads_names_and_postal_codes_from_counts(spark, monkeypatch):
    """Rows with missing and repeated values, invented for the test."""
    kinds = [("01001", "Bé", "01000", "46.1,5.1"), (" 01001", "BE", None, "46.3,5.3"), ("01001", None, "1000", None), ("01001", "A", "01002", ""), ("97101", "", "x", "1"), (None, "A", "01000", "1,1")]
    raw = [(code, name, postal, None, None, gps) for code, name, postal, gps in kinds] * 30
    stored, store = [], directory.materialize
    monkeypatch.setattr(directory, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    got = sorted(map(tuple, directory.commune_directory(spark.createDataFrame(raw, S.RAW_SCHEMA)).collect()))
    assert got == [("01001", "BE", "01", ["01000", "01002"], 46.1, 5.1, 120), ("97101", None, "971", [], None, None, 30)]
    assert [df.count() for df in stored] == [150, 5] and S.GPS not in stored[0].columns


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_commune_directory(spark, scale, request):
    folder = request.getfixturevalue(scale)
    groups = defaultdict(list)
    for r in refine.split_coordinates(departments._localities(spark, folder), keep_text=True).collect():
        code = (r[S.CODE_INSEE] or "").strip(" \t\n\r\f\v").upper()
        if len(code) == 5 and code[2:].isdigit() and code.isascii() and (code[:2].isdigit() or code[:2] in ("2A", "2B")):
            groups[code].append(r)
    got = {r.code_insee: r for r in storage.commune_directory_job(spark, folder).collect()}
    assert set(got) == set(groups)
    for code, rows in groups.items():
        names = Counter(filter(None, (normalize_name_value(r[S.NAME] or "") for r in rows)))
        points = [(r[S.LATITUDE], r[S.LONGITUDE]) for r in rows if None not in (r[S.LATITUDE], r[S.LONGITUDE])]
        middle = [sorted(x)[(len(x) + 1) // 2 - 1] for x in zip(*points)] or [None, None]
        postal = {c.strip() for r in rows if (c := r[S.CODE_POSTAL])}
        postal = sorted({c.zfill(5) for c in postal if c.isascii() and c.isdigit() and len(c) in (4, 5)})
        assert tuple(got[code])[1:] == (
            min(names, key=lambda n: (-names[n], n), default=None), code[: 3 if code[:2] == "97" else 2], postal, *middle, len(rows)
        )
