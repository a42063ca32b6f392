"""The locality change feed: replays, event time, current state and history.

A change refers to one routing entry by (municipality code, postal code,
sub-locality line), NULL matching NULL.  Per entry the change with the
latest event time wins, ties to the larger change id, whatever the order in
which deliveries arrived.  That rule is a maximum, so applying it is
idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions.postal import trimmed
from postalytics.runtime import bounded_broadcast, materialize, null_safe_on

CHANGE_TYPES = ("add", "update", "remove")
EVENT_TIME = "event_time"


def normalized_type(c="change_type") -> Column:
    """Change type trimmed and lower-cased (NULL stays NULL)."""
    return F.lower(trimmed(c))


def without_replays(changes: DataFrame) -> DataFrame:
    """One row per change id; replays are exact copies, so any copy will do."""
    return changes.dropDuplicates(["change_id"])


def effective_changes(changes: DataFrame) -> DataFrame:
    """Replays removed, types normalised, unknown types dropped, ``event_time`` added.

    Event time is when the change was made, or its delivery time when that
    is unknown.
    """
    out = without_replays(changes).withColumn("change_type", normalized_type())
    out = out.where(F.col("change_type").isin(*CHANGE_TYPES))
    return out.withColumn(EVENT_TIME, F.coalesce(F.col("changed_at"), F.col("delivered_at")))


def latest_per_entry(changes: DataFrame) -> DataFrame:
    """The winning change of each entry key: latest event time, then largest id.

    Partially aggregated per key before the shuffle, so an entry changed
    very often costs one row per map task.
    """
    payload = F.struct(
        F.col(EVENT_TIME),
        F.col("change_id"),
        F.col("change_type"),
        *[F.col(c) for c in S.RAW_COLUMNS if c not in S.ENTRY_KEY],
    )
    w = changes.groupBy(*S.ENTRY_KEY).agg(F.max(payload).alias("_w"))
    return w.select(
        *S.ENTRY_KEY,
        *[F.col(f"_w.{c}").alias(c) for c in [EVENT_TIME, "change_id", "change_type"]],
        *[F.col(f"_w.{c}").alias(c) for c in S.RAW_COLUMNS if c not in S.ENTRY_KEY],
    )


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The locality table after the whole change feed.

    Entries without changes keep all their base rows (repeats included);
    an entry whose winning change is a removal disappears; any other
    changed entry has exactly one row, the winner's values.
    """
    winners = latest_per_entry(effective_changes(changes))
    keys = bounded_broadcast(winners.select(*[F.col(k).alias("_k_" + k) for k in S.ENTRY_KEY]))
    untouched = base.join(keys, null_safe_on(base, keys, [(k, "_k_" + k) for k in S.ENTRY_KEY]), "left_anti")
    current = winners.where(F.col("change_type") != "remove").select(*S.RAW_COLUMNS)
    return untouched.select(*S.RAW_COLUMNS).unionByName(current)


def validity_history(changes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each effective change with the time range during which it held.

    ``valid_to`` is the event time of the next change of the same entry
    (event time order, ties by change id); ``is_current`` marks the last
    change of an entry unless it is a removal.

    An entry may be changed very often, so its history is not gathered in
    one task: changes are range-partitioned on (entry, event time, id),
    which splits a busy entry across partitions, and each change is stored
    with its range number so the split is fixed.  The successor is found inside each partition;
    the last change of an entry in a partition takes the first change of
    the next non-empty partition when that one continues the same entry.
    """
    eff = effective_changes(changes)
    order = [*S.ENTRY_KEY, EVENT_TIME, "change_id"]
    n = partitions or int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        eff.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order]).withColumn(
            "_p", F.spark_partition_id()
        )
    )
    within = Window.partitionBy("_p", *S.ENTRY_KEY).orderBy(EVENT_TIME, "change_id")
    local = ranged.withColumn("_next", F.lead(EVENT_TIME).over(within))
    firsts = ranged.groupBy("_p").agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
    following = firsts.select(
        F.col("_p").alias("_fp"),
        F.lead("_first").over(Window.orderBy("_p")).alias("_nf"),
    )
    following = bounded_broadcast(following)
    joined = local.join(following, local["_p"] == following["_fp"], "left")
    same_entry = None
    for k in S.ENTRY_KEY:
        c = F.col(k).eqNullSafe(F.col(f"_nf.{k}"))
        same_entry = c if same_entry is None else same_entry & c
    valid_to = F.coalesce(F.col("_next"), F.when(F.col("_nf").isNotNull() & same_entry, F.col(f"_nf.{EVENT_TIME}")))
    out = joined.withColumn("valid_to", valid_to)
    return out.select(
        "change_id",
        *S.ENTRY_KEY,
        "change_type",
        F.col(EVENT_TIME).alias("valid_from"),
        "valid_to",
        (F.col("valid_to").isNull() & (F.col("change_type") != "remove")).alias("is_current"),
    )


def late(changes: DataFrame, days: int = 7) -> DataFrame:
    """Changes delivered more than ``days`` after they were made, with the lag in days."""
    lag_us = F.unix_micros("delivered_at") - F.unix_micros("changed_at")
    out = without_replays(changes).where(F.col("changed_at").isNotNull() & (lag_us > days * 86_400 * 1_000_000))
    return out.select(
        "change_id", "delivery_id", "changed_at", "delivered_at", (lag_us / F.lit(86_400_000_000.0)).alias("lag_days")
    )


def per_delivery(changes: DataFrame) -> DataFrame:
    """Changes and rows per delivery and normalised change type (others are 'unknown')."""
    t = normalized_type()
    t = F.when(t.isin(*CHANGE_TYPES), t).otherwise(F.lit("unknown"))
    return changes.withColumn("change_type", t).groupBy("delivery_id", "change_type").agg(
        F.count_distinct("change_id").alias("nb_changes"), F.count(F.lit(1)).alias("nb_rows")
    )


def most_changed(changes: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` entries with the most distinct changes, with their position.

    Counting is a partially aggregated group-by; the top ``n`` is taken per
    partition before the final merge.
    """
    counts = without_replays(changes).groupBy(*S.ENTRY_KEY).agg(F.count(F.lit(1)).alias("nb_changes"))
    order = [F.col("nb_changes").desc()] + [F.col(k).asc_nulls_first() for k in S.ENTRY_KEY]
    head = counts.orderBy(*order).limit(n)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long")).select(
        "position", *S.ENTRY_KEY, "nb_changes"
    ).orderBy("position")


def commune_summary(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Per municipality code, its changes by type and the share of its entries they touch.

    Base entries and changes (replays removed) are tagged and unioned, then
    aggregated twice: once per entry key, which says whether the entry is in
    the base table and how often each change type hits it, and once per
    municipality.  Both aggregations combine partially before their
    shuffle, so a municipality with a very large share of rows or changes
    still costs only one row per map task; no join is needed.

    An entry counts as touched when the base table holds it and at least one
    add, update or remove refers to it; changes of any other type are
    counted as ``nb_unknown_type`` only.  ``touched_share`` is NULL for a
    municipality with no base entry.  NULL codes form a group of their own.
    """
    t = normalized_type()
    kind = F.when(t.isin(*CHANGE_TYPES), t).otherwise(F.lit("unknown"))
    zero = F.lit(0).cast("long")
    from_base = base.select(
        *S.ENTRY_KEY, F.lit(1).cast("long").alias("_in_base"), *[zero.alias(f"_{k}") for k in (*CHANGE_TYPES, "unknown")]
    )
    from_feed = without_replays(changes).withColumn("_kind", kind).select(
        *S.ENTRY_KEY,
        zero.alias("_in_base"),
        *[(F.col("_kind") == F.lit(k)).cast("long").alias(f"_{k}") for k in (*CHANGE_TYPES, "unknown")],
    )
    counted = [f"_{k}" for k in (*CHANGE_TYPES, "unknown")]
    per_entry = from_base.unionByName(from_feed).groupBy(*S.ENTRY_KEY).agg(
        F.max("_in_base").alias("_in_base"), *[F.sum(c).alias(c) for c in counted]
    )
    known = F.col("_add") + F.col("_update") + F.col("_remove")
    touched = ((F.col("_in_base") == 1) & (known > 0)).cast("long")
    out = per_entry.groupBy(S.CODE_INSEE).agg(
        F.sum(known + F.col("_unknown")).alias("nb_changes"),
        F.sum("_add").alias("nb_adds"),
        F.sum("_update").alias("nb_updates"),
        F.sum("_remove").alias("nb_removes"),
        F.sum("_unknown").alias("nb_unknown_type"),
        F.sum("_in_base").alias("nb_entries"),
        F.sum(touched).alias("nb_entries_touched"),
    )
    share = F.when(F.col("nb_entries") > 0, F.col("nb_entries_touched") / F.col("nb_entries"))
    return out.withColumn("touched_share", share.cast("double"))


def with_previous_change(eff: DataFrame, partitions: int | None = None) -> DataFrame:
    """Effective changes with ``previous``, the same entry's change just before: its time, id, type and values.

    A busy entry's changes spread over several ranges, as in
    :func:`validity_history`; the first change in a range looks at the last
    one of the range before.
    """
    order = [*S.ENTRY_KEY, EVENT_TIME, "change_id"]
    whole = F.struct(*order, "change_type", *[c for c in S.RAW_COLUMNS if c not in S.ENTRY_KEY])
    n = partitions or int(eff.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = eff.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
    ranged = materialize(ranged.withColumn("_p", F.spark_partition_id()))
    within = Window.partitionBy("_p", *S.ENTRY_KEY).orderBy(EVENT_TIME, "change_id")
    lasts = ranged.groupBy("_p").agg(F.max(whole).alias("_last"))
    lasts = bounded_broadcast(
        lasts.select(F.col("_p").alias("_lp"), F.lag("_last").over(Window.orderBy("_p")).alias("_last"))
    )
    joined = ranged.withColumn("_own", F.lag(whole).over(within)).join(lasts, F.col("_p") == F.col("_lp"), "left")
    same = F.col("_last").isNotNull()
    for k in S.ENTRY_KEY:
        same = same & F.col(k).eqNullSafe(F.col(f"_last.{k}"))
    before = F.coalesce("_own", F.when(same, F.col("_last")))
    return joined.withColumn("previous", before).drop("_own", "_last", "_lp", "_p")


def conflicts(base: DataFrame, changes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Changes that contradict the table they meet, in order of event time.

    ``conflict`` is ``already_exists`` for an add of an entry that exists and
    ``missing`` for an update or removal of one that does not.  An entry
    exists after any add or update and is gone after a removal, whether or
    not that change was a conflict itself.
    """
    eff = with_previous_change(effective_changes(changes), partitions)
    known = materialize(base.select(*[F.col(k).alias("_k_" + k) for k in S.ENTRY_KEY]).distinct().withColumn("_in_base", F.lit(True)))
    rows = eff.join(known, null_safe_on(eff, known, [(k, "_k_" + k) for k in S.ENTRY_KEY]), "left")
    exists = F.coalesce(F.col("previous.change_type") != "remove", F.col("_in_base"), F.lit(False))
    conflict = F.when((F.col("change_type") == "add") & exists, "already_exists").when(
        (F.col("change_type") != "add") & ~exists, "missing"
    )
    out = rows.withColumn("conflict", conflict).where("conflict is not null")
    return out.select("change_id", *S.ENTRY_KEY, "change_type", EVENT_TIME, "conflict")


def counts_by_delivery(base: DataFrame, changes: DataFrame, department: Column) -> DataFrame:
    """Rows per department as they stood after each delivery of changes.

    ``department`` must depend on the postal code alone, which is part of an
    entry's key: a change then only adds or removes rows of one department.
    Each entry's latest change so far is followed over the deliveries, of
    which there is one a week, and only the differences are summed.
    """
    latest = F.max(F.struct(EVENT_TIME, "change_id", "change_type")).alias("_w")
    steps = effective_changes(changes).groupBy(*S.ENTRY_KEY, "delivery_id").agg(latest)
    over = Window.partitionBy(*S.ENTRY_KEY).orderBy("delivery_id")
    steps = steps.withColumn("_rows", (F.max("_w").over(over)["change_type"] != "remove").cast("long"))
    steps = steps.withColumn("_before", F.lag("_rows").over(over))
    known = materialize(base.groupBy(*[F.col(k).alias("_k_" + k) for k in S.ENTRY_KEY]).agg(F.count(F.lit(1)).alias("_base")))
    steps = steps.join(known, null_safe_on(steps, known, [(k, "_k_" + k) for k in S.ENTRY_KEY]), "left")
    moved = F.col("_rows") - F.coalesce("_before", "_base", F.lit(0))
    differences = steps.select("delivery_id", department.alias(S.DEPARTMENT), moved.alias("_n"))
    start = base.select(F.lit(None).cast("long").alias("delivery_id"), department.alias(S.DEPARTMENT), F.lit(1).cast("long").alias("_n"))
    sums = materialize(differences.unionByName(start).groupBy("delivery_id", S.DEPARTMENT).agg(F.sum("_n").alias("_n")))
    deliveries = [r[0] for r in changes.select("delivery_id").where("delivery_id is not null").distinct().collect()]
    every = sums.select(S.DEPARTMENT).distinct().withColumn(
        "delivery_id", F.explode(F.array(*map(F.lit, deliveries)).cast("array<bigint>"))
    )
    rows = sums.unionByName(every.withColumn("_n", F.lit(0).cast("long"))).groupBy("delivery_id", S.DEPARTMENT).agg(F.sum("_n").alias("_n"))
    so_far = Window.partitionBy(S.DEPARTMENT).orderBy(F.col("delivery_id").asc_nulls_first())
    rows = rows.withColumn(S.COUNT, F.sum("_n").over(so_far))
    return rows.where(F.col("delivery_id").isNotNull() & (F.col(S.COUNT) > 0)).select("delivery_id", S.DEPARTMENT, S.COUNT)
