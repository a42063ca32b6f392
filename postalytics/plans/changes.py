"""Named queries over the locality change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import postal
from postalytics.operators import anchor, moments, refine, releases
from postalytics.operators import changes as C
from postalytics.sources import files, tables


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.locality_changes(spark, data_dir)


def change_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with replayed copies removed."""
    return C.without_replays(_feed(spark, data_dir))


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes delivered more than a week after they were made."""
    return C.late(_feed(spark, data_dir), days=7)


def changes_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and rows per delivery and change type."""
    return C.per_delivery(_feed(spark, data_dir))


def most_changed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty entries changed most often."""
    return C.most_changed(_feed(spark, data_dir), 20)


def changes_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The locality table after applying the whole change feed."""
    return C.apply_changes(tables.localities(spark, data_dir), _feed(spark, data_dir))


def change_history_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each effective change with the time range during which it held."""
    return C.validity_history(_feed(spark, data_dir))


def department_seat_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments whose seat moves once the change feed is applied, with old and new seat.

    The seat is recomputed on the current table (after all changes) and
    compared null-safely with the seat on the base table; departments that
    gain or lose their only located row appear with a NULL on one side.
    """
    base = refine.with_department(tables.localities(spark, data_dir))
    current = refine.with_department(C.apply_changes(tables.localities(spark, data_dir), _feed(spark, data_dir)))
    before = anchor.department_seats(base).select(
        F.col(S.DEPARTMENT).alias("_b_dept"),
        F.col("seat_code_postal").alias("old_seat_code_postal"),
        F.col("seat_gps").alias("old_seat_gps"),
    )
    after = anchor.department_seats(current).select(
        F.col(S.DEPARTMENT).alias("_a_dept"),
        F.col("seat_code_postal").alias("new_seat_code_postal"),
        F.col("seat_gps").alias("new_seat_gps"),
    )
    both = before.join(after, before["_b_dept"].eqNullSafe(after["_a_dept"]), "full_outer")
    moved = ~(
        F.col("old_seat_code_postal").eqNullSafe(F.col("new_seat_code_postal"))
        & F.col("old_seat_gps").eqNullSafe(F.col("new_seat_gps"))
    )
    return both.where(moved).select(
        F.when(F.col("_b_dept").isNotNull() | F.col("_a_dept").isNull(), F.col("_b_dept"))
        .otherwise(F.col("_a_dept"))
        .alias(S.DEPARTMENT),
        "old_seat_code_postal",
        "old_seat_gps",
        "new_seat_code_postal",
        "new_seat_gps",
    )


def commune_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality, changes by type and the share of its entries touched by the feed."""
    return C.commune_summary(tables.localities(spark, data_dir), _feed(spark, data_dir))


def change_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that add an entry that exists, or update or remove one that does not."""
    return C.conflicts(tables.localities(spark, data_dir), _feed(spark, data_dir))


def seat_at_each_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seat that each change's department had at that moment, so that past distances can be reproduced."""
    return moments.seats_at_changes(tables.localities(spark, data_dir), _feed(spark, data_dir))


def update_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each update of the postal file altered: name, routing label or coordinates, and how far the entry moved."""
    return moments.update_effects(tables.localities(spark, data_dir), _feed(spark, data_dir))


def department_counts_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locality rows per department as they stood after each weekly delivery of changes."""
    base = tables.localities(spark, data_dir)
    return C.counts_by_delivery(base, _feed(spark, data_dir), postal.department(S.CODE_POSTAL))


def release_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries added, removed or updated from each full release of the postal file to the next."""
    lines = tables.postal_releases(spark, data_dir)
    return releases.release_changes(files.parsed_lines(lines, "released_on"), lines)


def release_price_of_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release, how many people live in municipalities whose entry changed, so that mailings can be re-checked."""
    lines = tables.postal_releases(spark, data_dir)
    return releases.people_in_changed_communes(files.parsed_lines(lines, "released_on"), lines, tables.people(spark, data_dir))
