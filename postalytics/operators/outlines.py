"""Outlines of departments: convex hulls merged from hulls of their parts."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import geo
from postalytics.operators.directory import commune_directory
from postalytics.operators.quantiles import group_quantile
from postalytics.runtime import bounded_broadcast, materialize

_CORNERS = "departement string, corner_no long, latitude double, longitude double"


def _turns_left(a, b, c) -> bool:
    """Whether the way from ``a`` over ``b`` to ``c`` turns left, north being up; exact where rounding could decide."""
    left, right = (b[1] - a[1]) * (c[0] - a[0]), (b[0] - a[0]) * (c[1] - a[1])
    if abs(left - right) > 1e-12 * (abs(left) + abs(right)):
        return left > right
    (ay, ax), (by, bx), (cy, cx) = (map(Fraction, p) for p in (a, b, c))
    return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)


def convex_corners(points) -> list[tuple[float, float]]:
    """Corners of the smallest convex shape around (latitude, longitude) points.

    They run counter-clockwise from the smallest latitude, then longitude;
    points on a straight edge are no corners.
    """
    points = sorted(set(points))
    if len(points) < 3:
        return points

    def chain(ordered) -> list:
        kept = []
        for point in ordered:
            while len(kept) > 1 and not _turns_left(kept[-2], kept[-1], point):
                kept.pop()
            kept.append(point)
        return kept[:-1]

    return chain(points) + chain(points[::-1])


def _hulls(rows: pd.DataFrame) -> pd.DataFrame:
    parts = []
    for department, own in rows.groupby(S.DEPARTMENT, dropna=False):
        corners = convex_corners(zip(own[S.LATITUDE].tolist(), own[S.LONGITUDE].tolist()))
        part = pd.DataFrame(corners, columns=[S.LATITUDE, S.LONGITUDE])
        part.insert(0, "corner_no", range(1, len(part) + 1))
        part.insert(0, S.DEPARTMENT, department)
        parts.append(part)
    return pd.concat(parts) if parts else pd.DataFrame(columns=[S.DEPARTMENT, "corner_no", S.LATITUDE, S.LONGITUDE])


def outlines(points: DataFrame) -> DataFrame:
    """One row per corner of each department's outline around its ``latitude`` and ``longitude`` points.

    Every batch of points is reduced to its corners before the shuffle, so a
    task that merges a department sees few points however many it has.
    """

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(_hulls, batches)

    columns = [S.DEPARTMENT, S.LATITUDE, S.LONGITUDE]
    return points.select(*columns).mapInPandas(reduce, _CORNERS).groupBy(S.DEPARTMENT).applyInPandas(_hulls, _CORNERS)


def department_outlines(df: DataFrame, max_degrees: float = 1.0) -> DataFrame:
    """The outline of each department around its municipalities.

    Municipalities further than ``max_degrees`` from the lower median
    latitude and longitude of their department probably have wrong
    coordinates and are left out.
    """
    communes = commune_directory(df).where(F.col(S.LATITUDE).isNotNull()).select(S.DEPARTMENT, S.LATITUDE, S.LONGITUDE)
    communes = materialize(communes)
    lat, lon = (group_quantile(communes, [S.DEPARTMENT], axis, 0.5, name=f"middle_{axis}") for axis in (S.LATITUDE, S.LONGITUDE))
    near = communes.join(bounded_broadcast(lat.join(lon, S.DEPARTMENT)), S.DEPARTMENT)
    distance = geo.planar_distance(S.LATITUDE, S.LONGITUDE, f"middle_{S.LATITUDE}", f"middle_{S.LONGITUDE}")
    return outlines(near.where(distance <= max_degrees))
