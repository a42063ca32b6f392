"""Structured Streaming jobs over arriving locality rows, changes and extract files.

Every job keeps its progress in a checkpoint folder, so stopping it at any
point and starting it again with the same folders resumes exactly once.
Sinks are either Spark's exactly-once file sink or ``foreachBatch`` writers
that key their output by batch id and overwrite it, which makes a replayed
batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics import schemas as S
from postalytics.functions import postal
from postalytics.operators import anchor, changes, refine, releases, summaries
from postalytics.runtime import bounded_broadcast, materialize, null_safe_on, temporary_tables
from postalytics.sources import files
from postalytics.streaming.store import path_exists, read_batches, write_batch

# Buckets used to spread a stored table by a hash of its key, so that a
# batch reads only the buckets it touches.
KEY_BUCKETS = 64


def run_to_completion(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Running department counts ---------------------------------------------------------


def department_counts_stream(rows: DataFrame, output: str, checkpoint: str):
    """Keep row counts per department up to date as locality rows arrive.

    A stateful streaming aggregation (state kept in ``checkpoint``) emits
    the complete table after each batch, which replaces the published
    counts at ``output``.  Returns the started query.
    """
    counts = summaries.department_counts(refine.with_department(rows))

    def publish(batch: DataFrame, batch_id: int) -> None:
        files.write_parquet(batch, output)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Seat distance statistics ---------------------------------------------------------

_COUNTED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in (S.DEPARTMENT, S.CODE_POSTAL, S.GPS)]
    + [T.StructField("n", T.LongType(), True), T.StructField("_bucket", T.IntegerType(), True)]
)


def _dept_bucket(dept_col) -> F.Column:
    return F.pmod(F.xxhash64(dept_col), F.lit(KEY_BUCKETS)).cast("int")


def distance_stats_stream(rows: DataFrame, root: str, checkpoint: str):
    """Keep exact per-department seat distance statistics as rows arrive.

    A new row may move its department's seat and so every distance in it.
    The distances depend only on postal code and GPS text, so each batch
    stores how often each pair of them arrived per department, in folders by
    a hash of the department, and recomputes the departments it touched from
    the folders that hold them; other departments keep their published
    values.  Each batch publishes a complete statistics version under
    ``root/stats``.
    """
    store = f"{root}/rows"
    published = f"{root}/stats"
    counted = [S.DEPARTMENT, S.CODE_POSTAL, S.GPS]

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = refine.with_department(batch.select(*S.RAW_COLUMNS)).groupBy(*counted).agg(F.count(F.lit(1)).alias("n"))
        write_batch(arrived.withColumn("_bucket", _dept_bucket(S.DEPARTMENT)), store, batch_id, ["_bucket"])
        with temporary_tables(spark):
            stored = read_batches(spark, store, _COUNTED_SCHEMA, before=batch_id + 1, also=["batch"])
            touched = materialize(stored.where(F.col("batch") == batch_id).select(S.DEPARTMENT, "_bucket").distinct())
            buckets = [r[0] for r in touched.select("_bucket").distinct().collect()]
            keys = bounded_broadcast(touched.select(F.col(S.DEPARTMENT).alias("_t")), materialized=True)
            stored = stored.where(F.col("_bucket").isin(buckets))
            affected = stored.join(keys, null_safe_on(stored, keys, [(S.DEPARTMENT, "_t")]), "left_semi")
            totals = materialize(affected.groupBy(*counted).agg(F.sum("n").alias("n")))
            distances = anchor.with_seat_distance(totals)
            fresh = summaries.distance_stats_exact(distances, weight="n")
            previous = latest_stats(spark, published, before=batch_id)
            kept = previous.join(keys, null_safe_on(previous, keys, [(S.DEPARTMENT, "_t")]), "left_anti")
            write_batch(kept.unionByName(fresh.select(*S.STATS_SCHEMA.fieldNames())), published, batch_id)

    return (
        rows.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_stats(spark: SparkSession, published: str, before: int | None = None) -> DataFrame:
    """The most recent complete statistics version (optionally older than ``before``)."""
    if not path_exists(spark, published):
        return spark.createDataFrame([], S.STATS_SCHEMA)
    versions = spark.read.schema(
        T.StructType(S.STATS_SCHEMA.fields + [T.StructField("batch", T.LongType(), True)])
    ).parquet(published)
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    last = versions.agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], S.STATS_SCHEMA)
    return versions.where(F.col("batch") == last).select(*S.STATS_SCHEMA.fieldNames())


# Change application ---------------------------------------------------------------

_STORE_EXTRA = [
    T.StructField("_event_time", T.TimestampType(), True),
    T.StructField("_change_id", T.LongType(), True),
    T.StructField("_removed", T.BooleanType(), True),
]
_ORDER = ["_event_time", "_change_id"]


def _version(spark: SparkSession, store: str) -> str | None:
    """Folder of the store's latest complete version; a version is complete once its ``ready`` record exists."""
    number = 0
    while path_exists(spark, f"{store}/version-{number}/ready"):
        number += 1
    return f"{store}/version-{number - 1}" if number else None


def _write_version(rows: DataFrame, folder: str) -> None:
    files.write_parquet(rows, f"{folder}/base")
    files.write_parquet(rows.sparkSession.range(1), f"{folder}/ready")


def _store_rows(rows: DataFrame, derive) -> DataFrame:
    """Raw columns, derived ones and the store's own, in that order."""
    extra = [f.name for f in _STORE_EXTRA]
    out = derive(rows) if derive is not None else rows
    more = [c for c in out.columns if c not in S.RAW_COLUMNS and c not in extra]
    return out.select(*S.RAW_COLUMNS, *more, *extra)


def initialize_store(base: DataFrame, store: str, derive=None) -> None:
    """Write the initial locality table into the store unless it already holds one.

    Base rows carry no event time, so any change of their entry wins.
    ``derive`` optionally appends columns computed from the six raw ones
    (for a refined table); they are computed for every merged change too.
    """
    if _version(base.sparkSession, store) is None:
        rows = base.select(
            *S.RAW_COLUMNS,
            F.lit(None).cast("timestamp").alias("_event_time"),
            F.lit(None).cast("long").alias("_change_id"),
            F.lit(False).alias("_removed"),
        )
        _write_version(_store_rows(rows, derive), f"{store}/version-0")


def _latest(rows: DataFrame) -> DataFrame:
    """The latest change of every entry among stored rows."""
    whole = F.struct(*[F.col(c) for c in rows.columns])
    return rows.groupBy(*S.ENTRY_KEY).agg(F.max_by(whole, F.struct(*_ORDER)).alias("_w")).select("_w.*")


def _stored(spark: SparkSession, store: str, before: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The base table and the changes merged since, of batches before ``before``."""
    folder = _version(spark, store)
    base = spark.read.parquet(f"{folder}/base")
    return base, read_batches(spark, f"{folder}/changes", base.schema, before)


def merge_changes(spark: SparkSession, batch: DataFrame, store: str, derive=None, batch_id: int | None = None) -> None:
    """Merge a batch of changes into the stored table without touching what is stored.

    Per entry the batch's latest change (by event time, then change id) is
    kept if it is later than the stored one, in a folder of the batch's own.
    Late changes thus lose to newer ones and replays add nothing.  Removed
    entries stay as tombstones carrying their event time.  A batch that is
    run again under the same ``batch_id`` replaces its earlier try.
    """
    if batch_id is None:
        numbers = read_batches(spark, f"{_version(spark, store)}/changes", T.StructType([]), also=["batch"])
        batch_id = 1 + (numbers.agg(F.max("batch")).first()[0] or 0)
    base, merged = _stored(spark, store, before=batch_id)
    winners = changes.latest_per_entry(changes.effective_changes(batch)).select(
        *S.RAW_COLUMNS,
        F.col(changes.EVENT_TIME).alias("_event_time"),
        F.col("change_id").alias("_change_id"),
        (F.col("change_type") == "remove").alias("_removed"),
    )
    known = merged.unionByName(base.where(F.col("_event_time").isNotNull()))
    known = known.groupBy(*[F.col(k).alias("_k_" + k) for k in S.ENTRY_KEY]).agg(F.max(F.struct(*_ORDER)).alias("_known"))
    joined = winners.join(known, null_safe_on(winners, known, [(k, "_k_" + k) for k in S.ENTRY_KEY]), "left")
    later = joined.where(F.col("_known").isNull() | (F.struct(*_ORDER) > F.col("_known"))).select(*winners.columns)
    write_batch(_store_rows(later, derive), f"{_version(spark, store)}/changes", batch_id)


def compact_store(spark: SparkSession, store: str) -> None:
    """Fold all merged changes into a new version of the base table.

    Run it between merges.  Readers of the version before keep their files.
    """
    number = int(_version(spark, store).rpartition("-")[2])
    _write_version(_combined(*_stored(spark, store)), f"{store}/version-{number + 1}")


def _combined(base: DataFrame, merged: DataFrame) -> DataFrame:
    """Base rows of entries without a merged change, and each other entry's latest change."""
    latest = _latest(merged)
    keys = latest.select(*[F.col(k).alias("_k_" + k) for k in S.ENTRY_KEY])
    same = null_safe_on(base, keys, [(k, "_k_" + k) for k in S.ENTRY_KEY])
    return base.join(keys, same, "left_anti").unionByName(latest)


def change_apply_stream(changes_stream: DataFrame, store: str, checkpoint: str):
    """Apply the change feed batch by batch to the stored table; returns the started query."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch.sparkSession, batch, store, batch_id=batch_id)

    return (
        changes_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current rows held by a change store, without its bookkeeping columns."""
    stored = _combined(*_stored(spark, store))
    keep = [c for c in stored.columns if not c.startswith("_")]
    return stored.where(~F.col("_removed")).select(*keep)


# Event-time change windows ----------------------------------------------------------

_KEPT_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField(S.DEPARTMENT, T.StringType(), True),
    ]
)
_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("max_changed_at", T.TimestampType(), True),
    ]
)


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400 * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def change_windows_stream(changes_stream: DataFrame, root: str, checkpoint: str, allowance_days: int = 7):
    """Count changes per UTC day of change and department, in event time.

    The watermark of delivery k is the latest change time among earlier
    deliveries minus ``allowance_days``; changes of delivery k made before
    it are dropped as too late, as are changes without a change time and
    replays of a change already kept.  The watermark is kept explicitly
    per delivery (with microsecond precision) next to the kept changes, so
    a batch may hold one delivery or several.  Only kept changes newer than
    the oldest watermark in play are consulted for replays, which bounds
    that state.
    """
    kept_root = f"{root}/kept"
    summary_root = f"{root}/deliveries"
    allowance = F.expr(f"INTERVAL {int(allowance_days)} DAYS")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("changed_at").isNotNull())
        here = rows.groupBy("delivery_id").agg(F.max("changed_at").alias("max_changed_at"))
        earlier = read_batches(spark, summary_root, _SUMMARY_SCHEMA, before=batch_id)
        first_here = here.agg(F.min("delivery_id")).first()[0]
        if first_here is None:
            return
        earlier = earlier.where(F.col("delivery_id") < first_here)
        summaries_all = materialize(earlier.unionByName(here))
        earlier_deliveries = Window.orderBy("delivery_id").rowsBetween(Window.unboundedPreceding, -1)
        prior_max = F.max("max_changed_at").over(earlier_deliveries)
        marks = summaries_all.withColumn("_watermark", prior_max - allowance)
        marks = bounded_broadcast(marks.select(F.col("delivery_id").alias("_d"), "_watermark"))
        firsts = rows.groupBy("change_id").agg(
            F.min_by(F.struct("delivery_id", "changed_at", "code_postal"), F.col("delivery_id")).alias("_f")
        ).select("change_id", "_f.*")
        judged = firsts.join(marks, firsts["delivery_id"] == marks["_d"])
        on_time = judged.where(F.col("_watermark").isNull() | (F.col("changed_at") >= F.col("_watermark")))
        low = marks.agg(F.min("_watermark")).first()[0]
        seen = read_batches(spark, kept_root, _KEPT_SCHEMA, before=batch_id)
        if low is not None:
            seen = seen.where(F.col("changed_at") >= F.lit(low))
        fresh = on_time.join(seen.select("change_id"), "change_id", "left_anti")
        kept = fresh.select(
            "change_id",
            "changed_at",
            utc_day("changed_at").alias("day"),
            postal.department("code_postal").alias(S.DEPARTMENT),
        )
        write_batch(kept, kept_root, batch_id)
        write_batch(here, summary_root, batch_id)

    return (
        changes_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def change_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept changes per day and department, from a change-window job's output."""
    kept = read_batches(spark, f"{root}/kept", _KEPT_SCHEMA)
    return kept.groupBy("day", S.DEPARTMENT).agg(F.count(F.lit(1)).alias("nb_changes"))


# Extract ingestion -------------------------------------------------------------------


def extract_ingest_stream(spark: SparkSession, source_glob: str, output: str, checkpoint: str):
    """Ingest extract files as they land into an append-only Parquet table.

    Files are read with the declared six-string schema, header lines
    skipped; the file sink's log records which files were committed, so a
    restart neither loses nor repeats a file.
    """
    stream = spark.readStream.schema(S.RAW_SCHEMA).options(**_stream_extract_options()).csv(source_glob)
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )


def _stream_extract_options() -> dict:
    opts = dict(files.EXTRACT_OPTIONS)
    opts.pop("recursiveFileLookup", None)
    return opts


# Release history ---------------------------------------------------------------------

_DATES_SCHEMA = T.StructType([T.StructField("released_on", T.DateType(), True)])
_LISTED_SCHEMA = T.StructType(S.RAW_SCHEMA.fields + [T.StructField("releases", T.ArrayType(T.DateType()), True)])
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _latest_batch(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    versions = read_batches(spark, root, schema, before, also=["batch"])
    last = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == F.lit(last)).drop("batch")


def release_history_stream(spark: SparkSession, source: str, store: str, checkpoint: str):
    """Keep the listing history up to date as files of monthly releases land; returns the started query.

    Files lie under ``source`` in ``released_on=<date>/file_name=<name>/``
    and may arrive in any order.  The store has one row per distinct line
    with its releases, and the dates of all releases, also of those whose
    files hold nothing but a header.  A release lists nearly all entries anew, so every
    batch writes the whole store to a folder of its own, made from the folder
    before it; a batch that is run again replaces its earlier try.
    """
    place = [T.StructField("released_on", T.DateType(), True), T.StructField("file_name", T.StringType(), True)]

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("released_on").distinct(), f"{store}/dates", batch_id)
        known = _latest_batch(batch.sparkSession, f"{store}/rows", _LISTED_SCHEMA, before=batch_id)
        listed = releases.rows_with_releases(batch.where(~F.col("is_file")))
        write_batch(releases.merged_releases(known, listed), f"{store}/rows", batch_id)

    lines = spark.readStream.schema(T.StructType(S.RAW_SCHEMA.fields + place)).options(**_stream_extract_options()).csv(source)
    # One row per file, whose content is not read: a file without lines still belongs to a release.
    seen = spark.readStream.format("binaryFile").schema(T.StructType(T.StructType.fromDDL(_FILE_SCHEMA).fields + place)).load(source)
    seen = seen.select("released_on", F.lit(True).alias("is_file"))
    stream = lines.drop("file_name").withColumn("is_file", F.lit(False)).unionByName(seen, allowMissingColumns=True)
    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def release_history(spark: SparkSession, store: str) -> DataFrame:
    """From when to when each row was listed, from a release-history job's store."""
    dates = read_batches(spark, f"{store}/dates", _DATES_SCHEMA)
    return releases.listing_history(_latest_batch(spark, f"{store}/rows", _LISTED_SCHEMA), dates)
