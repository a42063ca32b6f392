"""Data-quality operators: validation, duplicates, spelling variants, code consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import checks, postal, text


def validated(df: DataFrame) -> DataFrame:
    """Append ``is_valid`` and ``reasons`` (failed check names joined by ',').

    Checks, in order: five-digit postal code, INSEE code (two digits or
    2A/2B, then three digits), non-blank name, and well-formed GPS text
    when present.  No text is changed.
    """
    reasons = checks.failed_checks(S.CODE_POSTAL, S.CODE_INSEE, S.NAME, S.GPS)
    return df.withColumn("reasons", reasons).withColumn("is_valid", F.col("reasons") == F.lit("")).select(
        *df.columns, "is_valid", "reasons"
    )


def coordinate_quality(df: DataFrame, dept_col: str = S.DEPARTMENT) -> DataFrame:
    """Per department: rows, and rows with missing, malformed and usable coordinates."""
    missing = checks.is_blank(S.GPS)
    usable = ~missing & checks.gps_well_formed(S.GPS)
    return df.groupBy(dept_col).agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.count(F.when(missing, 1)).alias("nb_missing"),
        F.count(F.when(~missing & ~usable, 1)).alias("nb_malformed"),
        F.count(F.when(usable, 1)).alias("nb_usable"),
    )


def exact_duplicates(df: DataFrame, columns=None) -> DataFrame:
    """Distinct row values occurring at least twice, with their number of ``copies``.

    NULL equals NULL and text compares exactly.  Partial aggregation keeps
    heavily repeated rows cheap to count.
    """
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def deduplicated(df: DataFrame) -> DataFrame:
    """One row per distinct row value."""
    return df.distinct()


def distinct_communes(df: DataFrame, dept_col: str = S.DEPARTMENT) -> DataFrame:
    """Per department: distinct non-NULL municipality codes (exact text) and rows."""
    return df.groupBy(dept_col).agg(
        F.count_distinct(S.CODE_INSEE).alias("nb_communes"), F.count(F.lit(1)).alias("nb_rows")
    )


def approx_distinct_communes(df: DataFrame, dept_col: str = S.DEPARTMENT, rsd: float = 0.02) -> DataFrame:
    """Per department, a HyperLogLog++ estimate of distinct municipality codes.

    The sketch has a fixed size set by ``rsd`` (relative standard error),
    merges across partitions, and ignores row order and repeats.
    """
    return df.groupBy(dept_col).agg(F.approx_count_distinct(S.CODE_INSEE, rsd).alias("nb_communes_approx"))


def name_variants(df: DataFrame) -> DataFrame:
    """Municipalities spelled several ways, and whether normalisation reconciles them.

    Distinct (code, raw name) pairs are formed first, so the name
    normalisation runs once per spelling rather than once per row.
    """
    pairs = df.where(F.col(S.CODE_INSEE).isNotNull() & F.col(S.NAME).isNotNull()).select(S.CODE_INSEE, S.NAME).distinct()
    pairs = pairs.withColumn("_norm", text.normalized_name(S.NAME))
    grouped = pairs.groupBy(S.CODE_INSEE).agg(
        F.count(F.lit(1)).alias("nb_raw_names"),
        F.count_distinct("_norm").alias("nb_normalized_names"),
        F.min("_norm").alias("normalized_name"),
    )
    return grouped.where(F.col("nb_raw_names") >= 2)


def insee_postal_mismatches(df: DataFrame) -> DataFrame:
    """Rows whose postal code points to another department than their municipality code.

    The postal side uses the corrected Corsica ranges and, for ``97``,
    the first three characters of the trimmed code; the municipality side
    is its first two characters upper-cased, or three after ``97``.
    """
    dept_postal = postal.department(S.CODE_POSTAL, postal.CORRECTED_CORSICA_RANGES)
    dept_postal = F.when(dept_postal == "97", F.substring(postal.trimmed(S.CODE_POSTAL), 1, 3)).otherwise(dept_postal)
    insee_two = F.upper(F.substring(S.CODE_INSEE, 1, 2))
    dept_insee = F.when(insee_two == "97", F.upper(F.substring(S.CODE_INSEE, 1, 3))).otherwise(insee_two)
    out = df.withColumn("dept_postal", dept_postal).withColumn("dept_insee", dept_insee)
    return out.where(
        F.col("dept_postal").isNotNull()
        & F.col("dept_insee").isNotNull()
        & (F.col("dept_postal") != F.col("dept_insee"))
    )


def shared_postal_codes(df: DataFrame) -> DataFrame:
    """Trimmed postal codes carried by at least two distinct municipality codes."""
    g = df.withColumn("_cp", postal.trimmed(S.CODE_POSTAL)).where(F.col("_cp").isNotNull())
    out = g.groupBy(F.col("_cp").alias(S.CODE_POSTAL)).agg(
        F.count_distinct(S.CODE_INSEE).alias("nb_communes"), F.count(F.lit(1)).alias("nb_rows")
    )
    return out.where(F.col("nb_communes") >= 2)


def multi_postal_communes(df: DataFrame) -> DataFrame:
    """Municipality codes carrying at least two distinct trimmed postal codes."""
    g = df.where(F.col(S.CODE_INSEE).isNotNull())
    out = g.groupBy(S.CODE_INSEE).agg(
        F.count_distinct(postal.trimmed(S.CODE_POSTAL)).alias("nb_postal_codes"), F.count(F.lit(1)).alias("nb_rows")
    )
    return out.where(F.col("nb_postal_codes") >= 2)


def routing_label_mismatch(df: DataFrame, dept_col: str = S.DEPARTMENT) -> DataFrame:
    """Per department: rows, rows with name and label, and labels not matching the name.

    Both texts are normalised as municipality names; a trailing ``CEDEX``
    word (with any number after it) is removed from the label first.  Rows
    are first counted per distinct (department, name, label), so the
    normalisation runs once per spelling pair rather than once per row.
    """
    spellings = df.groupBy(dept_col, S.NAME, S.ROUTING_LABEL).agg(F.count(F.lit(1)).alias("_c"))
    label = F.regexp_replace(text.normalized_name(S.ROUTING_LABEL), r"(^| )CEDEX( [0-9]+)?$", "")
    label = F.regexp_replace(label, r"^ +| +$", "")
    both = F.col(S.NAME).isNotNull() & F.col(S.ROUTING_LABEL).isNotNull()
    mismatch = both & (text.normalized_name(S.NAME) != label)
    return spellings.groupBy(dept_col).agg(
        F.sum("_c").cast("long").alias("nb_rows"),
        F.coalesce(F.sum(F.when(both, F.col("_c"))), F.lit(0)).cast("long").alias("nb_compared"),
        F.coalesce(F.sum(F.when(mismatch, F.col("_c"))), F.lit(0)).cast("long").alias("nb_mismatch"),
    )


def sublocalities(df: DataFrame) -> DataFrame:
    """Per municipality code (NULL a group): rows, distinct sub-locality lines, main entries."""
    return df.groupBy(S.CODE_INSEE).agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.count_distinct(S.LINE_5).alias("nb_sublocalities"),
        F.count(F.when(F.col(S.LINE_5).isNull(), 1)).alias("nb_main"),
    )


def repaired_postal_codes(df: DataFrame) -> DataFrame:
    """Append the normalised postal code and its department (corrected ranges)."""
    out = df.withColumn("code_postal_clean", postal.repaired_postal_code(S.CODE_POSTAL))
    return out.withColumn(
        S.DEPARTMENT, postal.department("code_postal_clean", postal.CORRECTED_CORSICA_RANGES)
    )
