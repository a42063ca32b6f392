"""Per-municipality change summary against a plain-Python count on hand-built rows."""

import datetime
from collections import defaultdict

from postalytics import schemas as S
from postalytics.operators import changes as C

T0 = datetime.datetime(2026, 1, 5)

# Made-up localities for the test: a repeated main entry, a NULL municipality
# code and a municipality with two sub-localities.
BASE = [
    ("01001", "AAA", "01400", None, "AAA", "46.1,4.9"),
    ("01001", "AAA", "01400", None, "AAA", "46.1,4.9"),
    ("01001", "AAA", "01400", "HAMEAU", "AAA", None),
    ("01002", "BBB", "01640", None, "BBB", "46.0,5.4"),
    (None, "CCC", "02000", None, "CCC", None),
    ("2A004", "DDD", "20000", None, "DDD", "41.9,8.7"),
]

# Made-up change feed: a replayed change, an unknown type, a change to an
# entry missing from the base table, a NULL municipality and an upper-case type.
CHANGES = [
    (1, 1, T0, T0, "update", "01001", "AAA", "01400", None, "AAA", "46.2,4.9"),
    (1, 1, T0, T0, "update", "01001", "AAA", "01400", None, "AAA", "46.2,4.9"),
    (2, 1, T0, None, " REMOVE", "01001", None, "01400", "HAMEAU", None, None),
    (3, 2, T0, T0, "add", "01001", "AAA", "01400", "NOUVEAU", "AAA", None),
    (4, 2, T0, T0, None, "01002", "BBB", "01640", None, "BBB", None),
    (5, 3, T0, T0, "update", None, "CCC", "02000", None, "CCC", "49.5,3.6"),
    (6, 3, T0, T0, "purge", "09999", None, "09000", None, None, None),
]


def _expected():
    entries = defaultdict(set)
    for r in BASE:
        entries[r[0]].add((r[0], r[2], r[3]))
    seen, counts, touched = set(), defaultdict(lambda: defaultdict(int)), defaultdict(set)
    for r in CHANGES:
        if r[0] in seen:
            continue
        seen.add(r[0])
        t = (r[4] or "").strip().lower()
        kind = t if t in ("add", "update", "remove") else "unknown"
        counts[r[5]][kind] += 1
        key = (r[5], r[7], r[8])
        if kind != "unknown" and key in entries[r[5]]:
            touched[r[5]].add(key)
    out = set()
    for code in set(entries) | set(counts):
        c = counts[code]
        n = len(entries.get(code, ()))
        t = len(touched[code])
        out.add((
            code, sum(c.values()), c["add"], c["update"], c["remove"], c["unknown"], n, t,
            t / n if n else None,
        ))
    return out


def test_commune_summary_matches_plain_count(spark):
    base = spark.createDataFrame(BASE, S.RAW_SCHEMA)
    feed = spark.createDataFrame(CHANGES, S.CHANGES_SCHEMA)
    got = C.commune_summary(base, feed)
    assert got.columns == [
        S.CODE_INSEE, "nb_changes", "nb_adds", "nb_updates", "nb_removes", "nb_unknown_type",
        "nb_entries", "nb_entries_touched", "touched_share",
    ]
    assert set(map(tuple, got.collect())) == _expected()


def test_commune_summary_totals_on_odd_tables(spark, odd_dir):
    from postalytics.sources import tables

    base = tables.localities(spark, odd_dir)
    feed = tables.locality_changes(spark, odd_dir)
    got = C.commune_summary(base, feed)
    totals = got.groupBy().sum("nb_changes", "nb_entries").first()
    assert totals[0] == feed.select("change_id").distinct().count()
    assert totals[1] == base.select(*S.ENTRY_KEY).distinct().count()
