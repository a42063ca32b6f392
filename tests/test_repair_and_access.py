"""Repaired localities, distances to prefectures and confusable names against plain Python."""

import math
from collections import Counter, defaultdict

import pytest

from postalytics import runtime
from postalytics import schemas as S
from postalytics.functions.postal import CORRECTED_CORSICA_RANGES, department_of_value
from postalytics.functions.text import normalize_name_value
from postalytics.operators import directory, people, quantiles, refine, repair
from postalytics.plans import departments, storage
from postalytics.plans import people as people_plans


def _postal(code):
    code = (code or "").strip(" \t\n\r\f\v")
    return code.zfill(5) if code.isascii() and code.isdigit() and len(code) in (4, 5) else None


def _middle(points):
    return tuple(sorted(x)[(len(x) + 1) // 2 - 1] for x in zip(*points))


def _located(r):
    return (r[S.LATITUDE], r[S.LONGITUDE]) if None not in (r[S.LATITUDE], r[S.LONGITUDE]) else None


def _localities(spark, folder):
    return refine.split_coordinates(departments._localities(spark, folder), keep_text=True).collect()


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_locality_repair(spark, scale, request):
    folder = request.getfixturevalue(scale)
    points = {r.code_insee: (r.latitude, r.longitude) for r in storage.commune_directory_job(spark, folder).collect()}
    rows, known = [], defaultdict(set)
    for r in _localities(spark, folder):
        code = (r[S.CODE_INSEE] or "").strip(" \t\n\r\f\v").upper()
        name, postal = normalize_name_value(r[S.NAME] or "") or None, _postal(r[S.CODE_POSTAL])
        rows.append((code if code in points else None, name, postal, r[S.LINE_5], _located(r)))
        if code in points and name and postal:
            known[name, postal].add(code)
    expected = set()
    for code, name, postal, line, point in rows:
        same = known.get((name, postal), ())
        code = code or (min(same) if len(same) == 1 else None)
        if point and code and points[code][0] is not None and math.dist(point[::-1], points[code]) < math.dist(point, points[code]):
            point = point[::-1]
        if code and postal:
            expected.add((code, name, postal, line, *(point or (None, None))))
    got = [tuple(r) for r in storage.locality_repair_job(spark, folder).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected


def test_repair_stores_its_rows_once(spark, monkeypatch):
    """Rows with missing, repeated and swapped values, invented for the test."""
    kinds = [("01001", "A", "01000", "46.1,5.1"), ("01001", "A", "01000", "5.1,46.1"), (None, "A", "01000", None), (None, None, None, ""), ("01002", "B", "1000", "x,5")]
    raw = [(code, name, postal, None, None, gps) for code, name, postal, gps in kinds for _ in range(1 + 9 * (gps == "46.1,5.1"))] * 20
    stored = []
    store = runtime.materialize
    for module in (runtime, repair, quantiles, directory):
        monkeypatch.setattr(module, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    got = repair.repaired_localities(spark.createDataFrame(raw, S.RAW_SCHEMA))
    columns = ["code_insee", "name", "postal_code", S.LATITUDE, S.LONGITUDE]
    assert Counter(map(tuple, got.select(*columns).collect())) == {
        ("01001", "A", "01000", 46.1, 5.1): 220, ("01001", "A", "01000", None, None): 20,
        (None, None, None, None, None): 20, ("01002", "B", "01000", None, None): 20,
    }
    assert [n for df in stored if (n := df.count()) > 100] == [len(raw)]


def test_quantiles_ranked_apart(spark):
    rows = [(key, axis, None if i % 7 == 0 else i * 37 % 101 / 4) for key in ("a", "b", None) for axis in ("x", "y", None) for i in range(40 if axis else 25)]
    df = spark.createDataFrame([*rows, ("none", "x", None), *rows[:9]], "key string, axis string, v double")
    for limit in (5, 50_000):
        both = [quantiles.group_quantile(df, ["key", "axis"], "v", exact_limit=limit, apart=apart).collect() for apart in (None, "axis")]
        assert Counter(map(tuple, both[0])) == Counter(map(tuple, both[1])) and len(both[0]) == 10


def test_prefecture_access(spark, mid_dir):
    def area(code):
        dept = department_of_value(code, CORRECTED_CORSICA_RANGES)
        return code[:3] if dept == "97" else dept

    places = defaultdict(list)
    for r in _localities(spark, mid_dir):
        if _located(r) and _postal(r[S.CODE_POSTAL]):
            places[_postal(r[S.CODE_POSTAL])].append(_located(r))
    places = {code: _middle(points) for code, points in places.items()}
    seats = {area(code): places[code] for code in sorted(places, reverse=True)}
    residents = defaultdict(list)
    for r in people_plans.people_department(spark, mid_dir).collect():
        if r.code_postal:
            residents[area(r.code_postal)].append(places.get(r.code_postal))
    got = {r.departement: r for r in people_plans.people_prefecture_access(spark, mid_dir).collect()}
    assert set(got) == set(residents)
    for dept, homes in residents.items():
        placed = [h for h in homes if h]
        far = [math.dist(h, seats[dept]) for h in placed]
        nearer = sum(any(math.dist(h, s) < d for s in seats.values()) for h, d in zip(placed, far))
        row = got[dept]
        assert (row.nb_people, row.nb_placed, row.nb_nearer_elsewhere) == (len(homes), len(placed), nearer)
        assert row.dist_avg == (pytest.approx(sum(far) / len(far)) if far else None)


def test_prefecture_access_without_places(spark, mid_dir):
    table = people_plans.tables.people(spark, mid_dir)
    rows = people.prefecture_access(table, departments._localities(spark, mid_dir).limit(0)).collect()
    assert rows and all((r.nb_placed, r.dist_avg, r.nb_nearer_elsewhere) == (0, None, 0) for r in rows)


def test_confusable_names(spark, small_dir):
    # Invented names beside those of the table.
    more = ["BELAC", "Bélan", "BELA", "BEALC", "BELA", "B", "", None, "ÉBELA"]
    rows = [(f"{1 + i % 2:02}{900 + i}", name, "01000", None, None, None) for i, name in enumerate(more)]
    df = departments._localities(spark, small_dir).unionByName(spark.createDataFrame(rows, S.RAW_SCHEMA))
    communes = defaultdict(list)
    for r in directory.commune_directory(df).collect():
        if r.name:
            communes[r.name].append(r.departement)

    def one_error(a, b):
        short, long = sorted((a, b), key=len)
        cut = len(long) - len(short)
        return cut < 2 and any(short[:i] + short[i + 1 - cut :] == long[:i] + long[i + 1 :] for i in range(len(long)))

    expected = {
        (a, b, len(communes[a]), len(communes[b]), len({*communes[a]} & {*communes[b]}))
        for a in communes for b in communes if a < b and one_error(a, b)
    }
    got = Counter(tuple(r) for r in directory.confusable_names(df).collect())
    assert got == Counter(expected) and ("BELA", "BELAC", 2, 1, 1) in got
