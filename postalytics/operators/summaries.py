"""Counts, rankings and distance statistics per department."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.operators.quantiles import group_quantile, group_quantiles_approx
from postalytics.runtime import bounded_broadcast


def department_counts(df: DataFrame, dept_col: str = S.DEPARTMENT) -> DataFrame:
    """Rows per department as ``nb_localites``; NULL is a group of its own.

    Rows are counted, not distinct municipalities.  Partial aggregation
    before the shuffle keeps a dominant department cheap.
    """
    return df.groupBy(dept_col).agg(F.count(F.lit(1)).alias(S.COUNT))


def ranked(counts: DataFrame, dept_col: str = S.DEPARTMENT, count_col: str = S.COUNT) -> DataFrame:
    """Counts sorted largest first, ties by department (NULL first), with ``position``.

    The count table has one row per department, so the global window here
    runs over a small input.
    """
    order = [F.col(count_col).desc(), F.col(dept_col).asc_nulls_first()]
    return counts.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long")).orderBy(
        "position"
    )


def top(ranking: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a ranking, in ranking order."""
    return ranking.where(F.col("position") <= n).orderBy("position")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows as a preview."""
    return df.limit(n)


def distance_stats_approx(df: DataFrame, dept_col: str = S.DEPARTMENT, accuracy: int = 50_000) -> DataFrame:
    """Per department, approximate median (``dist_mean``) and mean (``dist_avg``) of ``distance``.

    ``dist_mean`` keeps its established name though it is a median; its
    rank error is at most n/accuracy.  One pass with fixed-size quantile
    summaries, partially aggregated before the shuffle.
    """
    d = F.col(S.DISTANCE).try_cast("double")
    return df.groupBy(dept_col).agg(
        F.percentile_approx(d, 0.5, accuracy).alias("dist_mean"), F.avg(d).alias("dist_avg")
    )


def distance_stats_exact(
    df: DataFrame, dept_col: str = S.DEPARTMENT, value: str = S.DISTANCE, with_count: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per department, the exact lower median (``dist_mean``) and mean (``dist_avg``).

    The lower median is the ceil(n/2)-th smallest non-NULL value, never an
    interpolation.  A row counts ``weight`` times, if such a column is named.
    See :func:`group_quantile` for how skew is handled.
    """
    mean = F.avg(value)
    if weight:
        mean = F.sum(F.col(value) * F.col(weight)) / F.sum(F.when(F.col(value).isNotNull(), F.col(weight)))
    return group_quantile(
        df.withColumn(value, F.col(value).try_cast("double")),
        [dept_col],
        value,
        0.5,
        name="dist_mean",
        count_name=with_count,
        weight=weight,
        extra_aggs=[mean.alias("dist_avg")],
    )


def with_group_stats(df: DataFrame, stats: DataFrame, dept_col: str = S.DEPARTMENT) -> DataFrame:
    """Put each department's statistics on every one of its rows (NULL matches NULL)."""
    stats = bounded_broadcast(stats.withColumnRenamed(dept_col, "_stat_dept"))
    joined = df.join(stats, df[dept_col].eqNullSafe(stats["_stat_dept"]), "left")
    return joined.drop("_stat_dept")


def distance_deciles(df: DataFrame, dept_col: str = S.DEPARTMENT, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles 0.1 ... 0.9 of ``distance`` per department."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    return group_quantiles_approx(df, [dept_col], S.DISTANCE, qs, accuracy)
