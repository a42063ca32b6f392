"""GPS text parsing and distances as Spark column expressions.

Points arrive as ``"lat,lon"`` text in decimal degrees.  A piece that is
missing, empty or not a plain decimal number reads as NULL instead of
failing, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
DECIMAL_TEXT = rf"^\s*({DECIMAL})\s*$"

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(text) -> Column:
    """The text as a double when it is a plain decimal number (spaces ignored)."""
    return F.regexp_extract(_col(text), DECIMAL_TEXT, 1).try_cast("double")


def gps_part(gps, index: int) -> Column:
    """The ``index``-th (0-based) comma-separated piece of a GPS text, as a double."""
    return decimal_or_null(F.get(F.split(_col(gps), ","), index))


def latitude(gps) -> Column:
    return gps_part(gps, 0)


def longitude(gps) -> Column:
    return gps_part(gps, 1)


def planar_distance(lat1, lon1, lat2, lon2) -> Column:
    """Euclidean distance in degrees, ignoring the Earth's curvature."""
    dlat = _col(lat1) - _col(lat2)
    dlon = _col(lon1) - _col(lon2)
    return F.sqrt(dlat * dlat + dlon * dlon)


def gps_text_distance(a, b, unlocated_as_zero: bool = True) -> Column:
    """Planar distance in degrees between two GPS texts.

    When either text is NULL the distance is 0.0 (the established rule,
    which pulls statistics down) or, with ``unlocated_as_zero=False``, NULL.
    Malformed text gives NULL in both modes.
    """
    a, b = _col(a), _col(b)
    d = planar_distance(latitude(a), longitude(a), latitude(b), longitude(b))
    missing = a.isNull() | b.isNull()
    return F.when(missing, F.lit(0.0) if unlocated_as_zero else F.lit(None).cast("double")).otherwise(d)


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
