"""Publication of releases, people behind changes, map tiles and office sites against plain Python."""

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from postalytics import runtime
from postalytics import schemas as S
from postalytics.operators import tiles
from postalytics.plans import changes, people, storage
from postalytics.sources import files, tables
from tests.test_moments import number


def clean_code(text):
    code = (text or "").strip()
    return code if re.fullmatch("[0-9]{5}", code) else "0" + code if re.fullmatch("[0-9]{4}", code) else None


def department(code):
    if code is None:
        return None
    return ("2A" if code < "20200" else "2B") if "20000" <= code <= "20999" else code[:2]


def zip_code(number):
    return str(number).zfill(5) if number is not None and 1000 <= number <= 99999 else None


@pytest.fixture(params=["mid_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def releases(spark, folder):
    """Rows of every release in date order."""
    lines = tables.postal_releases(spark, folder)
    found = {r[0]: [] for r in lines.select("released_on").distinct().collect()}
    for r in files.parsed_lines(lines, "released_on").collect():
        found[r.released_on].append(r)
    return sorted(found.items())


def key_of(row):
    return tuple(row[k] for k in S.ENTRY_KEY)


def test_people_behind_changes(spark, folder):
    insee = lambda r: (lambda c: c if re.fullmatch("(0[1-9]|[1-8][0-9]|9[0-5]|2[AB])[0-9]{3}|97[1-6][0-9]{2}", c) else None)((r.code_commune_insee or "").strip().upper())
    residents = Counter(zip_code(r.ZipCode) for r in spark.read.parquet(f"{folder}/people.parquet").collect())
    steps, expected = releases(spark, folder), []
    feed = defaultdict(set)
    for r in changes.release_change_feed(spark, folder).collect():
        feed[r.released_on].add(insee(r))
    for (_, old), (day, new) in zip(steps, steps[1:]):
        changed = feed[day] - {None}
        codes = {clean_code(r.code_postal) for r in old + new if insee(r) in changed} - {None}
        expected.append((day, len(changed), sum(residents[c] for c in codes)))
    assert sorted(map(tuple, changes.release_price_of_change(spark, folder).collect())) == expected


def tiles_of(points, limit, levels):
    """Final tiles by quartering with exact dividing lines."""
    out, waiting = {}, [(0, 0, 0, points)]
    while waiting:
        level, i, j, own = waiting.pop()
        if own and (len(own) <= limit or level == levels):
            out[level, i, j] = len(own)
        elif own:
            lat, lon = -90 + 180 * (2 * i + 1) / 2 ** (level + 1), -180 + 360 * (2 * j + 1) / 2 ** (level + 1)
            for north in (0, 1):
                for east in (0, 1):
                    part = [p for p in own if (p[0] >= lat, p[1] >= lon) == (north, east)]
                    waiting.append((level + 1, 2 * i + north, 2 * j + east, part))
    return out


def test_tiles(spark):
    edges = [-90.0, 90.0, 45.0, math.nextafter(45, 0), math.nextafter(45, 90), 0.0, -0.0, math.nextafter(0, -1), 2.8125, math.nextafter(2.8125, 0)]
    points = [(lat, lon) for lat in edges for lon in [*edges, 180.0, -180.0]] + [(47.3, 5.1)] * 40
    rows = spark.createDataFrame(points, "latitude double, longitude double")
    for levels in (4, 20):
        got = tiles.with_tiles(rows, max_rows=7, levels=levels).groupBy(*tiles.TILE).count().collect()
        assert {tuple(r)[:3]: r[3] for r in got} == tiles_of(points, 7, levels)


def test_tiles_of_many_places_need_few_counts(spark, monkeypatch):
    """Repeated points included; what is stored on the way follows the number of tiles, not of places."""
    points = [(40 + i % 151 / 20, i % 149 / 20) for i in range(20_000)] + [(1.5, 2.5)] * 3_000
    stored = []
    for module in (tiles, runtime):
        monkeypatch.setattr(module, "materialize", lambda df, store=runtime.materialize: stored.append(store(df)) or stored[-1])
    monkeypatch.setattr(tiles, "FILE_ROWS", 1_000)
    rows = spark.createDataFrame(points, "latitude double, longitude double").repartition(1)
    placed = tiles.with_tiles(rows, max_rows=500).groupBy(*tiles.TILE, "file").count().collect()
    got = Counter()
    for r in placed:
        got[tuple(r)[:3]] += r[4]
    assert got == tiles_of(points, 500, 20)
    assert sorted(r[4] for r in placed if r.level == 20) == [1_000] * 3
    assert sum(df.count() for df in stored) < len(set(points)) / 20
    assert tiles.with_tiles(rows.limit(0)).collect() == []


def test_office_sites(spark, folder):
    located, homes = defaultdict(list), Counter()
    for r in tables.localities(spark, folder).collect():
        point = number(r[S.GPS], 0), number(r[S.GPS], 1)
        if None not in point and clean_code(r.code_postal):
            located[clean_code(r.code_postal)].append(point)
    places = {c: tuple(sorted(axis)[(len(p) - 1) // 2] for axis in zip(*p)) for c, p in sorted(located.items())}
    for r in spark.read.parquet(f"{folder}/people.parquet").collect():
        homes[zip_code(r.ZipCode)] += 1
    homes = {c: n for c, n in homes.items() if c in places}
    far = lambda p, q: math.sqrt((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2)
    seats = {}
    for code, place in places.items():
        seats.setdefault(code[:3] if code[:2] == "97" else department(code), place)
    way = {c: min(far(places[c], s) for s in seats.values()) for c in homes}
    got = people.new_office_sites(spark, folder).collect()
    for row in got:
        saved = {p: sum(n * max(0, way[c] - far(places[c], p)) for c, n in homes.items()) for p in set(places.values())}
        best = max(saved.values())
        assert saved[row.latitude, row.longitude] == pytest.approx(best) and best > 0
        assert row.code_postal == min(c for c, p in places.items() if p == (row.latitude, row.longitude))
        nearer = [c for c in homes if far(places[c], (row.latitude, row.longitude)) < way[c]]
        assert row.nb_people == sum(homes[c] for c in nearer)
        way |= {c: far(places[c], (row.latitude, row.longitude)) for c in nearer}
        assert row.dist_avg == pytest.approx(sum(way[c] * n for c, n in homes.items()) / sum(homes.values()))
    assert [r.step for r in got] == list(range(1, 11))
