"""Readers for the postal tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postalytics import schemas as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw postal file: six string columns, one row per routing entry."""
    return read_table(spark, data_dir, "localities").select(*S.RAW_COLUMNS)


def locality_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly change feed of the postal file."""
    return read_table(spark, data_dir, "locality_changes").select(*S.CHANGE_COLUMNS)


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with a numeric postal code."""
    return read_table(spark, data_dir, "people").select("FirstName", "LastName", "Age", "ZipCode")


def postal_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of ``;``-separated postal extracts."""
    return read_table(spark, data_dir, "postal_file_lines").select("file_name", "line_no", "line")


def postal_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of the monthly full releases, each in several files."""
    return read_table(spark, data_dir, "postal_releases").select("file_name", "released_on", "line_no", "line")


def postal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal code range rules: ruleset, lo, hi, departement."""
    return read_table(spark, data_dir, "postal_ranges").select("range_id", "ruleset", "lo", "hi", "departement")
