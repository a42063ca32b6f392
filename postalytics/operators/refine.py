"""Row-wise refinement of the locality table: projection, GPS split, departments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics import schemas as S
from postalytics.functions import geo, postal
from postalytics.runtime import bounded_broadcast


def clean(df: DataFrame) -> DataFrame:
    """Keep postal code, municipality code, name and GPS text, in that order."""
    return df.select(*S.CLEAN_COLUMNS)


def split_coordinates(df: DataFrame, gps_col: str = S.GPS, keep_text: bool = False) -> DataFrame:
    """Replace the GPS text by ``latitude`` and ``longitude`` doubles.

    The text is cut at commas; the first two pieces are read as plain
    decimal numbers (spaces ignored) and later pieces are ignored.  A
    missing, empty or non-numeric piece gives NULL; no range check is made.
    """
    out = df.withColumns({S.LATITUDE: geo.latitude(gps_col), S.LONGITUDE: geo.longitude(gps_col)})
    return out if keep_text else out.drop(gps_col)


def with_department(
    df: DataFrame,
    code_col: str = S.CODE_POSTAL,
    ranges=postal.DEFAULT_CORSICA_RANGES,
    out_col: str = S.DEPARTMENT,
) -> DataFrame:
    """Append the department derived from the postal code with native expressions.

    With the default ``ranges`` 20200-29999 is ``2B``, so mainland 21-29
    also become ``2B`` (kept so existing outputs do not change); pass
    ``CORRECTED_CORSICA_RANGES`` to keep those departments.
    """
    return df.withColumn(out_col, postal.department(code_col, ranges))


def department_udf(ranges=postal.DEFAULT_CORSICA_RANGES):
    """The department rule as a per-row Python function (Arrow transport).

    Follows the native expression exactly and never fails on NULL or
    non-numeric codes.  It exists to compare the slow path with the native
    one; prefer :func:`with_department`.
    """

    def rule(code):
        return postal.department_of_value(code, ranges)

    return F.udf(rule, T.StringType(), useArrow=True)


def with_department_udf(
    df: DataFrame, code_col: str = S.CODE_POSTAL, out_col: str = S.DEPARTMENT
) -> DataFrame:
    """Append the department computed by the per-row user function."""
    return df.withColumn(out_col, department_udf()(F.col(code_col)))


def with_folded_department(df: DataFrame, dept_col: str = S.DEPARTMENT, out_col: str | None = None) -> DataFrame:
    """Fold ``2A`` and ``2B`` into ``20``, in place or into ``out_col``."""
    return df.withColumn(out_col or dept_col, postal.fold_corsica(dept_col))


def with_department_from_ranges(
    df: DataFrame,
    ranges: DataFrame,
    rulesets: Sequence[str] = ("corrected", "overseas"),
    code_col: str = S.CODE_POSTAL,
    out_col: str = S.DEPARTMENT,
    buckets_per_range: int = 16,
) -> DataFrame:
    """Append the department using postal range rules held as data.

    ``ranges`` has columns ``ruleset``, ``lo``, ``hi``, ``departement``.  A
    code whose integer value lies in a chosen range gets that range's
    department, otherwise its first two characters.  The chosen ranges
    must not overlap.  The range lookup is an equi-join on a coarse bucket
    of the number followed by a bounds filter, so it scales with the number
    of rules instead of testing every rule on every row.
    """
    chosen = ranges.where(F.col("ruleset").isin(list(rulesets))).select(
        F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.col("departement").alias("_range_dept")
    )
    widest = chosen.agg(F.max(F.col("_hi") - F.col("_lo"))).first()[0]
    width = max(1, int(widest or 0) // buckets_per_range + 1)
    lookup = chosen.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_lo") / width), F.floor(F.col("_hi") / width)))
    )
    lookup = bounded_broadcast(lookup)
    rows = df.withColumn("_n", postal.postal_number(code_col)).withColumn("_bucket", F.floor(F.col("_n") / width))
    joined = rows.join(
        lookup,
        (rows["_bucket"] == lookup["_bucket"]) & rows["_n"].between(lookup["_lo"], lookup["_hi"]),
        "left",
    )
    return joined.select(
        *[rows[c] for c in df.columns],
        F.coalesce(lookup["_range_dept"], F.substring(rows[code_col], 1, 2)).alias(out_col),
    )


def refined(df: DataFrame, keep_text: bool = False) -> DataFrame:
    """Refined localities: GPS split into numbers plus the department."""
    return with_department(split_coordinates(df, keep_text=keep_text))


def located_mainland(df: DataFrame) -> DataFrame:
    """Rows with usable coordinates outside the overseas prefixes 97 and 98."""
    out = with_department(split_coordinates(df, keep_text=True))
    return out.where(
        F.col(S.LATITUDE).isNotNull()
        & F.col(S.LONGITUDE).isNotNull()
        & F.col(S.DEPARTMENT).isNotNull()
        & ~F.col(S.DEPARTMENT).isin("97", "98")
    )
