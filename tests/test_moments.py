"""The table just before each change, against replaying the feed change by change."""

import math

import pytest

from postalytics import schemas as S
from postalytics.functions.postal import department_of_value
from postalytics.plans import changes as plans


def number(text, place):
    """One of the two numbers of a GPS text, None if it is none."""
    parts = (text or "").split(",")
    try:
        found = float(parts[place])
        return found if any(c.isdigit() for c in parts[place]) and math.isfinite(found) else None
    except (IndexError, ValueError):
        return None


def distance(a, b):
    points = [number(t, i) for t in (a, b) for i in (0, 1)]
    return None if None in points else math.hypot(points[0] - points[2], points[1] - points[3])


def replayed(spark, folder):
    """Every effective change in order, with the table's rows before it, by entry."""
    table = {}
    for r in spark.read.parquet(f"{folder}/localities.parquet").collect():
        table.setdefault(tuple(r[k] for k in S.ENTRY_KEY), []).append(r)
    feed = {r.change_id: r for r in spark.read.parquet(f"{folder}/locality_changes.parquet").collect()}
    for r in sorted(feed.values(), key=lambda r: (r.changed_at or r.delivered_at, r.change_id)):
        kind = (r.change_type or "").strip().lower()
        if kind in ("add", "update", "remove"):
            key = tuple(r[k] for k in S.ENTRY_KEY)
            yield r, kind, key, table
            table[key] = [] if kind == "remove" else [r]


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_seats(spark, scale, request):
    folder, expected = request.getfixturevalue(scale), set()
    for r, _, key, table in replayed(spark, folder):
        area = department_of_value(key[1])
        located = [(k[1], row[S.GPS]) for k, rows in table.items() if department_of_value(k[1]) == area for row in rows if row[S.GPS] is not None]
        seat = min(located, key=lambda p: (p[0] is not None, p[0] or "", p[1]), default=(None, None))
        expected.add((r.change_id, r.changed_at or r.delivered_at, area, *seat))
    got = [tuple(r) for r in plans.seat_at_each_change(spark, folder).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_update_effects(spark, scale, request):
    folder, expected = request.getfixturevalue(scale), {}
    for r, kind, key, table in replayed(spark, folder):
        if kind == "update" and table.get(key):
            rows = table[key]
            moved = [d for row in rows if (d := distance(r[S.GPS], row[S.GPS])) is not None]
            flags = [all(row[c] != r[c] for row in rows) for c in (S.NAME, S.ROUTING_LABEL, S.GPS)]
            expected[r.change_id] = (r.changed_at or r.delivered_at, *flags, min(moved, default=None))
    got = {r.change_id: tuple(r)[1:] for r in plans.update_effects(spark, folder).collect()}
    assert got.keys() == expected.keys() and len(got) > 0
    for change, row in got.items():
        assert row[:4] == expected[change][:4]
        assert row[4] == pytest.approx(expected[change][4], abs=1e-9)
