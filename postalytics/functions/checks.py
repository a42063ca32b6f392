"""Format rules for locality rows, as boolean column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postalytics.functions.geo import DECIMAL

# Two plain decimal numbers separated by one comma, spaces allowed around each.
GPS_PAIR = rf"^\s*({DECIMAL})\s*,\s*({DECIMAL})\s*$"

# Check names, in the order they are reported.
CHECK_ORDER = ["postal_code", "insee_code", "name", "gps"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """NULL or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def postal_code_ok(code) -> Column:
    return F.coalesce(_col(code).rlike(r"^[0-9]{5}\z"), F.lit(False))


def insee_code_ok(code) -> Column:
    return F.coalesce(_col(code).rlike(r"^([0-9]{2}|2A|2B)[0-9]{3}\z"), F.lit(False))


def name_ok(name) -> Column:
    return ~is_blank(name)


def gps_well_formed(gps) -> Column:
    """Exactly two decimal numbers with latitude in [-90, 90] and longitude in [-180, 180]."""
    gps = _col(gps)
    lat = F.regexp_extract(gps, GPS_PAIR, 1).try_cast("double")
    lon = F.regexp_extract(gps, GPS_PAIR, 2).try_cast("double")
    return F.coalesce(
        gps.rlike(GPS_PAIR) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0),
        F.lit(False),
    )


def gps_ok(gps) -> Column:
    """Missing coordinates pass; present ones must be well formed."""
    return is_blank(gps) | gps_well_formed(gps)


def failed_checks(code_postal, code_insee, name, gps) -> Column:
    """Comma-joined names of the failed checks, in check order; empty when none."""
    return F.concat_ws(
        ",",
        F.when(~postal_code_ok(code_postal), F.lit("postal_code")),
        F.when(~insee_code_ok(code_insee), F.lit("insee_code")),
        F.when(~name_ok(name), F.lit("name")),
        F.when(~gps_ok(gps), F.lit("gps")),
    )
