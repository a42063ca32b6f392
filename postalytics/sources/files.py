"""File writers and readers: Parquet, headerless CSV and ``;``-separated extracts.

Every writer replaces earlier output at its path, so rerunning a job after
a stop leaves one copy.  Paths are always arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics import schemas as S
from postalytics.functions import text

# CSV options that write text exactly as it is: Spark's writer trims
# leading and trailing spaces unless told otherwise.
_CSV_WRITE_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# How the raw postal extracts are laid out: ';'-separated text whose first
# line names the columns.
EXTRACT_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "recursiveFileLookup": "true",
}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, replacing whatever was at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headerless comma-separated text, replacing earlier output."""
    df.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str, order: Sequence) -> None:
    """Write exactly one headerless CSV file whose lines follow ``order``.

    Meant for small results such as a ranking: all rows meet in one task.
    """
    df.coalesce(1).sortWithinPartitions(*order).write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless comma-separated text with a declared schema."""
    return spark.read.options(**_CSV_READ_OPTIONS).schema(schema).csv(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read department counts written by :func:`write_csv`."""
    return read_csv(spark, path, S.COUNTS_SCHEMA)


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read distance statistics written by :func:`write_csv`."""
    return read_csv(spark, path, S.STATS_SCHEMA)


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``;``-separated postal extract files with the six string columns.

    The first line of every file is skipped, empty fields read as NULL and
    text is kept exactly (spaces, leading zeros, accents).
    """
    return spark.read.options(**EXTRACT_OPTIONS).schema(S.RAW_SCHEMA).csv(path)


def parsed_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """The six string columns of extract lines held in a table, beside the columns ``keep``.

    ``lines`` has ``line_no`` and ``line``.  Headers and blank lines give no
    row; the others are read as :func:`read_extracts` reads them in a file.
    """
    options = {k: v for k, v in EXTRACT_OPTIONS.items() if k not in ("header", "encoding", "recursiveFileLookup")}
    body = lines.where((F.col("line_no") > 1) & ~F.col("line").rlike(r"^\s*$"))
    row = F.from_csv(text.without_final_cr("line"), S.RAW_SCHEMA.simpleString()[7:-1].replace(":", " "), options)
    return body.select(*keep, row.alias("_row")).select(*keep, "_row.*")


def ingest_extracts(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert extract files to a Parquet table at ``target`` and return it read back.

    The write replaces earlier output, so a rerun after a stop gives one copy.
    """
    write_parquet(read_extracts(spark, source), target)
    return read_parquet(spark, target)
