"""Session-level helpers: the shared work folder, staged tables and size-checked broadcasts.

Intermediate results that must survive the loss of an executor are written
as Parquet tables under the cluster's checkpoint folder
(``spark.checkpoint.dir``).  A session without one uses a folder beside its
warehouse tables, which every executor reaches too.
"""

from __future__ import annotations

import contextvars
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a computed lookup table may have to be broadcast.
BROADCAST_ROW_LIMIT = 200_000

# Spark's setting to delete the shuffle files of a query when it ends; a stored table needs them no more.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_open_tables: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("open_tables", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set under the warehouse only where none is named."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop-compatible file system."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/postalytics/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, computes ``df`` only
    once, and survives the loss of any executor because the files live in
    the shared folder.  Inside :class:`temporary_tables` the table goes when
    the block ends.
    """
    spark = df.sparkSession
    path = work_path(spark, "stage")
    tables = _open_tables.get()
    if tables is not None:
        tables.append(path)
    kept = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, kept)
    return spark.read.schema(df.schema).parquet(path)


def materialize_measured(df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """:func:`materialize`, with aggregates of the rows taken while they are written."""
    seen = Observation()
    table = materialize(df.observe(seen, *[column.alias(name) for name, column in measures.items()]))
    return table, seen.get


class temporary_tables:
    """Removes the tables that :func:`materialize` wrote inside the block.

    ``keep`` writes a result that outlives it::

        with temporary_tables(spark) as tables:
            ...
            return tables.keep(result)
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def __enter__(self) -> temporary_tables:
        self.token = _open_tables.set(self.paths)
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        _open_tables.reset(self.token)
        try:
            return materialize(df)
        finally:
            self.token = _open_tables.set(self.paths)

    def __exit__(self, *error) -> None:
        _open_tables.reset(self.token)
        for path in self.paths:
            fs, hpath = _file_system(self.spark, path)
            fs.delete(hpath, True)


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, materialized: bool = False
) -> DataFrame:
    """Mark ``df`` for broadcast only when its measured row count is small.

    ``df`` is first written to the shared folder (unless ``materialized``
    says it already is), so the count and the later join read the same
    small files instead of recomputing the table.  Beyond ``max_rows`` the plain DataFrame is
    returned and Spark plans a shuffle join, with adaptive execution
    splitting skewed keys.
    """
    table = df if materialized else materialize(df)
    if table.count() <= max_rows:
        return F.broadcast(table)
    return table


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    """Join condition matching NULL to NULL on each (left, right) column pair."""
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return cond
