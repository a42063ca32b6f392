"""Named streaming queries and the stored-table merge.

Each streaming query reads its table as a file stream, runs until all
available input is processed, and returns what its sink published.  The
folders live under the shared checkpoint folder; running a query again
with the same folders would resume rather than redo work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postalytics import schemas as S
from postalytics.operators import refine
from postalytics.runtime import work_path
from postalytics.sources import tables
from postalytics.streaming import jobs as J


def _stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """The table in ``data_dir``, a single Parquet file or a folder of them, read as a file stream.

    The path is written as a pattern: a stream accepts a single file only so.
    """
    return spark.readStream.schema(schema).parquet(tables.table_path(data_dir, f"{{{name}}}"))


def streaming_department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department counts maintained by a stateful stream over arriving locality rows."""
    root = work_path(spark, "stream-department-counts")
    rows = _stream(spark, data_dir, "localities", S.RAW_SCHEMA)
    J.run_to_completion(J.department_counts_stream(rows, f"{root}/counts", f"{root}/checkpoint"))
    return spark.read.schema(S.COUNTS_SCHEMA).parquet(f"{root}/counts")


def streaming_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact seat distance statistics refreshed as locality rows arrive."""
    root = work_path(spark, "stream-distance-stats")
    rows = _stream(spark, data_dir, "localities", S.RAW_SCHEMA)
    J.run_to_completion(J.distance_stats_stream(rows, f"{root}/state", f"{root}/checkpoint"))
    return J.latest_stats(spark, f"{root}/state/stats")


def streaming_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored locality table after applying the change feed as a stream."""
    root = work_path(spark, "stream-change-apply")
    store = f"{root}/store"
    J.initialize_store(tables.localities(spark, data_dir), store)
    feed = _stream(spark, data_dir, "locality_changes", S.CHANGES_SCHEMA)
    J.run_to_completion(J.change_apply_stream(feed, store, f"{root}/checkpoint"))
    return J.read_store(spark, store)


def streaming_change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per day of change and department, with a one-week lateness allowance."""
    root = work_path(spark, "stream-change-windows")
    feed = _stream(spark, data_dir, "locality_changes", S.CHANGES_SCHEMA)
    J.run_to_completion(J.change_windows_stream(feed, f"{root}/state", f"{root}/checkpoint"))
    return J.change_window_counts(spark, f"{root}/state")


def _refined(rows: DataFrame) -> DataFrame:
    return refine.with_department(refine.split_coordinates(rows, keep_text=True))


def refined_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refined table after merging the whole change feed into it in place."""
    store = work_path(spark, "refined-store")
    J.initialize_store(tables.localities(spark, data_dir), store, derive=_refined)
    J.merge_changes(spark, tables.locality_changes(spark, data_dir), store, derive=_refined)
    return J.read_store(spark, store)
