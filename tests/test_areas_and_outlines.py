"""Built-up areas and department outlines against plain Python."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from postalytics.operators.directory import commune_directory
from postalytics.operators.outlines import convex_corners
from postalytics.plans import geography


def expected_areas(rows, reach):
    """Every point's density and area by comparing all pairs of points."""
    near = lambda p, q: math.sqrt((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2)
    counts = Counter(rows)
    dense = sorted(p for p in counts if sum(n for q, n in counts.items() if near(p, q) <= reach) >= 10)
    area = {}
    for start in dense:
        if start not in area:
            area[start], open_ends = start, [start]
            while open_ends:
                here = open_ends.pop()
                for p in dense:
                    if p not in area and near(here, p) <= reach:
                        area[p] = start
                        open_ends.append(p)
    out = set()
    for p in counts:
        best = min(((near(p, q), q) for q in dense if near(p, q) <= reach), default=None)
        named = area.get(p) or (area[best[1]] if best else (None, None))
        out.add((*p, p in area, *named))
    return out


def outside(p, others):
    """Whether ``p`` lies outside the convex shape of ``others``: some line through it has them all on one side."""
    ways = sorted({(Fraction(q[0]) - Fraction(p[0]), Fraction(q[1]) - Fraction(p[1])) for q in others})
    cross = lambda a, b: a[0] * b[1] - a[1] * b[0]
    dot = lambda a, b: a[0] * b[0] + a[1] * b[1]
    return any(all(cross(a, b) > 0 or (cross(a, b) == 0 and dot(a, b) > 0) for b in ways) for a in ways)


@pytest.mark.parametrize("seed", range(6))
def test_corners(seed):
    rng = random.Random(seed)
    points = [(rng.randrange(8) / 10, rng.randrange(8) / 10) for _ in range(3 + 9 * seed)]
    corners = convex_corners(points)
    distinct = set(points)
    assert set(corners) == {p for p in distinct if len(distinct) == 1 or outside(p, distinct - {p})}
    assert corners[0] == min(distinct) and len(corners) == len(set(corners))
    for a, b, c in zip(corners, corners[1:], corners[2:]):
        assert (b[1] - a[1]) * (c[0] - a[0]) > (b[0] - a[0]) * (c[1] - a[1])
    assert convex_corners([(1.0, 2.0)] * 3) == [(1.0, 2.0)]
    assert convex_corners([(i / 10, i / 10) for i in range(5)]) == [(0.0, 0.0), (0.4, 0.4)]


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_department_outlines(spark, scale, request):
    folder, groups, expected = request.getfixturevalue(scale), {}, set()
    for r in commune_directory(spark.read.parquet(f"{folder}/localities.parquet")).collect():
        if r.latitude is not None:
            groups.setdefault(r.departement, []).append((r.latitude, r.longitude))
    for department, points in groups.items():
        middle = [sorted(axis)[(len(points) - 1) // 2] for axis in zip(*points)]
        kept = [p for p in points if math.hypot(p[0] - middle[0], p[1] - middle[1]) <= 1]
        expected |= {(department, i, *corner) for i, corner in enumerate(convex_corners(kept), 1)}
    got = [tuple(r) for r in geography.department_outlines(spark, folder).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected
