"""Frequent municipality names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import text


def frequent_names(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Normalised names found in at least ``share`` of all rows, with their counts.

    NULL names are left out but count in the total.  Counts come from a
    partially aggregated group-by: each map task ships one row per distinct
    name it saw, so the shuffle is bounded by distinct names, not rows; the
    name normalisation then runs once per spelling.  The counts are exact (which meets any approximate-count tolerance).
    """
    names = df.select(F.col(S.NAME))
    total = names.agg(F.count(F.lit(1))).first()[0]
    spellings = names.where(F.col(S.NAME).isNotNull()).groupBy(S.NAME).agg(F.count(F.lit(1)).alias("_c"))
    counts = spellings.groupBy(text.normalized_name(S.NAME).alias("name")).agg(
        F.sum("_c").cast("long").alias("approx_count")
    )
    return counts.where(F.col("approx_count") >= F.lit(share * total))
