"""Exact per-group order statistics that stay bounded under skew.

Spark's exact percentile aggregates keep every distinct value of a group in
one task's memory, which fails when one group holds a third of a very large
table.  Here the k-th smallest value of each group is found by narrowing a
value interval with histograms: each round is an ordinary partially
aggregated ``groupBy`` over (group, bucket), so no task ever holds a whole
group.  Once a group's interval holds at most ``exact_limit`` values they
are ranked with a window, which is then bounded too.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postalytics.runtime import BROADCAST_ROW_LIMIT, materialize, null_safe_on

_V = "_qv"


def _rank_for(q: float, n: Column) -> Column:
    """ceil(q * n) computed exactly, as a long."""
    frac = Fraction(str(q))
    if not 0 < frac <= 1:
        raise ValueError("q must lie in (0, 1]")
    num, den = frac.numerator, frac.denominator
    return ((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long") if den > 1 else n * F.lit(num)


def _renamed(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(k).alias(prefix + k) for k in keys], *[c for c in df.columns if c not in keys])


def group_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    q: float = 0.5,
    *,
    name: str = "quantile",
    count_name: str | None = None,
    weight: str | None = None,
    extra_aggs: Sequence[Column] = (),
    buckets: int = 1024,
    exact_limit: int = 50_000,
    materialized: bool = False,
    apart: str | None = None,
) -> DataFrame:
    """Per group of ``keys``, the ``ceil(q*n)``-th smallest non-NULL ``value``.

    For ``q = 0.5`` this is the lower median (for 1, 2, 3, 4 it is 2).
    Groups whose values are all NULL get NULL.  NULL keys form a group.
    ``extra_aggs`` are computed in the same first pass (for example a mean)
    and returned alongside; they may refer only to ``keys``, ``value`` and ``weight``.
    A row with a ``weight`` (a positive whole number) counts that many times.
    ``materialized`` says that ``df`` is read from a stored table, which is then not copied.
    ``apart`` names a key of few values; groups are then ranked for one of these at a time,
    so that a task sorts no more rows than with one call per value.
    The result has one row per group: ``keys``, ``name``, the optional count
    column and the extra aggregates.
    """
    keys = list(keys)
    times = F.col(weight) if weight else F.lit(1).cast("long")
    # The narrow (keys, value) projection is written once, so the passes
    # below read it instead of recomputing whatever produced the values.
    narrow = df.select(*keys, F.col(value), *([weight] if weight else []))
    narrow = narrow if materialized else materialize(narrow)
    base = narrow.select(*keys, F.col(value).alias(_V), times.alias("_w"))
    stats = materialize(
        narrow.withColumn(_V, F.col(value)).groupBy(*keys).agg(
            F.coalesce(F.sum(F.when(F.col(_V).isNotNull(), times)), F.lit(0)).alias("_n"), F.min(_V).alias("_lo"), F.max(_V).alias("_hi"), *extra_aggs
        )
    )
    # Every lookup below is a subset of the per-group state, so one count of
    # the groups bounds all of them.
    small = stats.count() <= BROADCAST_ROW_LIMIT

    def lookup_of(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    # A projection of the stored statistics; only narrowed states are stored anew.
    state = stats.select(
        *keys,
        "_lo",
        "_hi",
        F.col("_n").alias("_m"),
        _rank_for(q, F.col("_n")).alias("_k"),
    ).withColumn("_done", (F.col("_m") == 0) | (F.col("_lo") == F.col("_hi")))

    while True:
        active_cond = ~F.col("_done") & (F.col("_m") > exact_limit)
        active = state.where(active_cond)
        if active.limit(1).count() == 0:
            break
        lookup = lookup_of(_renamed(active.select(*keys, "_lo", "_hi"), keys, "_g_"))
        cand = base.join(lookup, null_safe_on(base, lookup, [(k, "_g_" + k) for k in keys]))
        cand = cand.where(F.col(_V).between(F.col("_lo"), F.col("_hi")))
        v = F.col(_V).cast("double")
        lo, hi = F.col("_lo").cast("double"), F.col("_hi").cast("double")
        rel = F.try_divide(v * 0.5 - lo * 0.5, hi * 0.5 - lo * 0.5) * F.lit(float(buckets))
        rel = F.when(F.isnan(rel) | rel.isNull(), F.lit(0.0)).otherwise(rel)
        inner = F.lit(1) + F.least(F.lit(buckets - 1), F.greatest(F.lit(0), F.floor(rel)))
        bucket = (
            F.when(F.col(_V) <= F.col("_lo"), F.lit(0))
            .when(F.col(_V) >= F.col("_hi"), F.lit(buckets + 1))
            .otherwise(inner)
        )
        hist = cand.groupBy(*keys, bucket.cast("long").alias("_b")).agg(
            F.sum("_w").alias("_c"), F.min(_V).alias("_bmin"), F.max(_V).alias("_bmax")
        )
        w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        ranks = lookup_of(_renamed(active.select(*keys, "_k"), keys, "_r_"))
        chosen = hist.join(ranks, null_safe_on(hist, ranks, [(k, "_r_" + k) for k in keys])).where(
            (F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))
        )
        narrowed = chosen.select(
            *keys,
            F.col("_bmin").alias("_lo"),
            F.col("_bmax").alias("_hi"),
            F.col("_c").alias("_m"),
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
        ).withColumn("_done", F.col("_lo") == F.col("_hi"))
        state = materialize(state.where(~active_cond).unionByName(narrowed))

    answers = state.where(F.col("_done") & (F.col("_m") > 0)).select(*keys, F.col("_lo").alias(name))

    def ranked(base: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
        lookup = lookup_of(_renamed(groups.select(*keys, "_lo", "_hi", "_k"), keys, "_g_"))
        cand = base.join(lookup, null_safe_on(base, lookup, [(k, "_g_" + k) for k in keys])).where(
            F.col(_V).between(F.col("_lo"), F.col("_hi"))
        )
        w = Window.partitionBy(*keys).orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (
            cand.withColumn("_rn", F.sum("_w").over(w))
            .where((F.col("_rn") - F.col("_w") < F.col("_k")) & (F.col("_k") <= F.col("_rn")))
            .select(*keys, F.col(_V).alias(name))
        )

    remaining = state.where(~F.col("_done"))
    if apart:
        for (value_apart,) in remaining.select(apart).distinct().collect():
            chosen = F.col(apart).eqNullSafe(F.lit(value_apart))
            picked = materialize(ranked(base.where(chosen), remaining.where(chosen), [k for k in keys if k != apart]))
            answers = answers.unionByName(picked.withColumn(apart, F.lit(value_apart)))
    elif remaining.limit(1).count() > 0:
        answers = answers.unionByName(ranked(base, remaining, keys))

    answers = lookup_of(_renamed(answers, keys, "_a_"))
    out = stats.join(answers, null_safe_on(stats, answers, [(k, "_a_" + k) for k in keys]), "left")
    extra_names = [c for c in stats.columns if c not in keys and c not in ("_n", "_lo", "_hi")]
    cols = [stats[k] for k in keys] + [F.col(name)]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    cols += [stats[c] for c in extra_names]
    return out.select(*cols)


def group_quantiles_approx(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group, approximate quantiles with rank error at most ``n / accuracy``.

    One partially aggregated pass with fixed-size quantile summaries; the
    result has one row per group and requested ``q``: ``keys``, ``q``,
    ``value``.
    """
    keys = list(keys)
    qarr = F.array(*[F.lit(float(x)) for x in qs])
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value, [float(x) for x in qs], accuracy).alias("_vals")
    )
    zipped = agg.select(*keys, F.explode(F.arrays_zip(qarr.alias("q"), F.col("_vals").alias("value"))).alias("_z"))
    return zipped.select(*keys, F.col("_z.q").alias("q"), F.col("_z.value").alias("value"))
