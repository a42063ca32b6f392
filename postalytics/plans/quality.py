"""Named data-quality queries over the locality and extract tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postalytics.functions import text
from postalytics.operators import directory, quality, refine
from postalytics.sources import tables


def _loc(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.localities(spark, data_dir)


def locality_validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every locality row with ``is_valid`` and the failed checks in ``reasons``."""
    return quality.validated(_loc(spark, data_dir))


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: missing, malformed and usable coordinates."""
    return quality.coordinate_quality(refine.with_department(_loc(spark, data_dir)))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row values occurring more than once, with their copies."""
    return quality.exact_duplicates(_loc(spark, data_dir))


def dedup_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The locality table without exact repeated rows."""
    return quality.deduplicated(_loc(spark, data_dir))


def distinct_communes_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct municipality codes and rows per department."""
    return quality.distinct_communes(refine.with_department(_loc(spark, data_dir)))


def approx_distinct_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct municipality codes per department."""
    return quality.approx_distinct_communes(refine.with_department(_loc(spark, data_dir)))


def commune_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities spelled several ways and whether normalisation reconciles them."""
    return quality.name_variants(_loc(spark, data_dir))


def insee_postal_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose postal code and municipality code disagree on the department."""
    return quality.insee_postal_mismatches(_loc(spark, data_dir))


def shared_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal codes serving several municipalities."""
    return quality.shared_postal_codes(_loc(spark, data_dir))


def multi_postal_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities served by several postal codes."""
    return quality.multi_postal_communes(_loc(spark, data_dir))


def routing_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, routing labels that do not match the municipality name."""
    return quality.routing_label_mismatch(refine.with_department(_loc(spark, data_dir)))


def sublocalities_per_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality: rows, distinct sub-locality lines and main entries."""
    return quality.sublocalities(_loc(spark, data_dir))


def postal_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised postal code and its department for every row."""
    return quality.repaired_postal_codes(_loc(spark, data_dir))


def extract_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw extract line classified as header, blank, bad field count or data."""
    lines = tables.postal_file_lines(spark, data_dir)
    body = text.without_final_cr("line")
    n_fields = text.field_count(body).cast("long")
    status = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(body.rlike(r"^\s*$"), F.lit("blank"))
        .when(n_fields != 6, F.lit("bad_field_count"))
        .otherwise(F.lit("data"))
    )
    return lines.select("file_name", "line_no", n_fields.alias("n_fields"), status.alias("status"))


def confusable_commune_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality names that one typing error turns into each other."""
    return directory.confusable_names(_loc(spark, data_dir))
