"""Small helpers shared by the streaming jobs: idempotent batch folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics.runtime import path_exists


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's output to its own folder, replacing a partial earlier try.

    Replaying a batch after a failure rewrites the same folder, so output is
    exactly once even though the sink itself is not transactional.
    """
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root}/batch={batch_id}")


def read_batches(
    spark: SparkSession, root: str, schema: T.StructType, before: int | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Batch folders under ``root``, optionally only those of batches before ``before``.

    Empty when nothing was written yet.  A replayed batch passes its own id
    as ``before`` so that output of its failed attempt is ignored.  ``also``
    may name ``batch`` to get each row's batch id as well.
    """
    names = [f.name for f in schema.fields] + list(also)
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType(), True)])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full).select(*names)
    out = spark.read.schema(full).parquet(root)
    if before is not None:
        out = out.where(F.col("batch") < before)
    return out.select(*names)
