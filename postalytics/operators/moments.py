"""The locality table as it stood just before each change of its feed.

Changes count in order of event time, ties by id, whenever they were
delivered.  A row of the table thus holds from one change of its entry to the
next, and nothing is replayed to look at a moment in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import geo, postal
from postalytics.operators import changes as C
from postalytics.runtime import bounded_broadcast, materialize, null_safe_on


def _moment() -> Column:
    return F.struct(C.EVENT_TIME, "change_id")


def _joined_on_entry(base: DataFrame, first: DataFrame, how: str) -> DataFrame:
    """``base`` rows beside ``first``, which has one row per entry; its columns are prefixed with ``_f_``."""
    first = bounded_broadcast(first.select(*[F.col(c).alias(f"_f_{c}") for c in first.columns]))
    return base.join(first, null_safe_on(base, first, [(k, f"_f_{k}") for k in S.ENTRY_KEY]), how)


def _seat_candidates(base: DataFrame, eff: DataFrame, department: Column) -> DataFrame:
    """Located rows with the moments ``since`` and ``until`` which they held; NULL: always before, or still."""
    never = F.lit(None).cast(eff.select(_moment().alias("m")).schema["m"].dataType)
    first = eff.where("previous is null").select(*S.ENTRY_KEY, _moment().alias("until"))
    listed = _joined_on_entry(base, first, "left").select(S.CODE_POSTAL, S.GPS, never.alias("since"), F.col("_f_until").alias("until"))
    replaced = eff.where("previous.change_type != 'remove'").select(
        S.CODE_POSTAL, f"previous.{S.GPS}", F.struct(f"previous.{C.EVENT_TIME}", "previous.change_id").alias("since"), _moment().alias("until")
    )
    current = C.latest_per_entry(eff).where("change_type != 'remove'").select(
        S.CODE_POSTAL, S.GPS, _moment().alias("since"), never.alias("until")
    )
    rows = listed.unionByName(replaced).unionByName(current).where(F.col(S.GPS).isNotNull())
    place = F.struct(F.col(S.CODE_POSTAL).alias("code"), F.col(S.GPS).alias("gps"))
    return rows.select(department.alias("area"), place.alias("place"), "since", "until").distinct()


def seats_at_changes(base: DataFrame, changes: DataFrame, department: Column | None = None) -> DataFrame:
    """For each change, the seat of its department just before: smallest located postal code, then GPS text.

    ``department`` must depend on the postal code alone.  Only rows that sort
    before a department's first never-changed one can have been its seat in
    passing.  Those few are looked up by department and day, so a department
    with a third of all changes is spread over the days.
    """
    department = postal.department(S.CODE_POSTAL) if department is None else department
    eff = materialize(C.with_previous_change(C.effective_changes(changes)))
    rows = materialize(_seat_candidates(base, eff, department))
    lasting = rows.where("since is null and until is null").groupBy(F.col("area").alias("_l_area")).agg(F.min("place").alias("lasting"))
    lasting = bounded_broadcast(lasting)
    passing = rows.where("since is not null or until is not null")
    passing = passing.join(lasting, null_safe_on(passing, lasting, [("area", "_l_area")]), "left")
    passing = passing.where("lasting is null or place < lasting")
    day = lambda moment: F.unix_date(F.to_date(moment))
    begin, end = eff.agg(F.min(day(C.EVENT_TIME)), F.max(day(C.EVENT_TIME))).first()
    days = F.sequence(F.coalesce(day(F.col(f"since.{C.EVENT_TIME}")), F.lit(begin)), F.coalesce(day(F.col(f"until.{C.EVENT_TIME}")), F.lit(end)))
    passing = passing.select(F.col("area").alias("_p_area"), "place", "since", "until", F.explode(days).alias("_p_day"))

    asked = eff.select("change_id", C.EVENT_TIME, department.alias(S.DEPARTMENT), day(C.EVENT_TIME).alias("_day"), _moment().alias("moment"))
    held = (F.col("since").isNull() | (F.col("since") < F.col("moment"))) & (F.col("until").isNull() | (F.col("until") >= F.col("moment")))
    pairs = asked.join(passing, null_safe_on(asked, passing, [(S.DEPARTMENT, "_p_area"), ("_day", "_p_day")]) & held, "left")
    best = pairs.groupBy("change_id", C.EVENT_TIME, S.DEPARTMENT).agg(F.min("place").alias("passing"))
    best = best.join(lasting, null_safe_on(best, lasting, [(S.DEPARTMENT, "_l_area")]), "left").withColumn("seat", F.least("passing", "lasting"))
    return best.select(
        "change_id", C.EVENT_TIME, S.DEPARTMENT, F.col("seat.code").alias("seat_code_postal"), F.col("seat.gps").alias("seat_gps")
    )


def update_effects(base: DataFrame, changes: DataFrame) -> DataFrame:
    """What each update altered in the rows that its entry had just before.

    An entry has one row after any change and may have several before its
    first one.  ``is_renamed``, ``is_rerouted`` and ``is_relocated`` tell that
    none of them had the update's name, routing label or GPS text;
    ``moved_by`` is the smallest distance in degrees to one of them.  Updates
    of entries without a row are left out.
    """
    values = [S.NAME, S.ROUTING_LABEL, S.GPS]
    eff = C.with_previous_change(C.effective_changes(changes)).where("change_type = 'update'")
    updates = materialize(eff.select("change_id", C.EVENT_TIME, *S.ENTRY_KEY, *values, "previous"))
    later = updates.where("previous.change_type != 'remove'").select(
        "change_id", C.EVENT_TIME, *[F.col(c).alias(f"new_{c}") for c in values], *[f"previous.{c}" for c in values]
    )
    first = _joined_on_entry(base, updates.where("previous is null").drop("previous"), "inner").select(
        F.col("_f_change_id").alias("change_id"), F.col(f"_f_{C.EVENT_TIME}").alias(C.EVENT_TIME),
        *[F.col(f"_f_{c}").alias(f"new_{c}") for c in values], *values,
    )
    new = f"new_{S.GPS}"
    distance = geo.planar_distance(geo.latitude(new), geo.longitude(new), geo.latitude(S.GPS), geo.longitude(S.GPS))
    altered = [~F.max(F.col(f"new_{c}").eqNullSafe(F.col(c))) for c in values]
    return later.unionByName(first).groupBy("change_id", C.EVENT_TIME).agg(
        *[test.alias(name) for test, name in zip(altered, ("is_renamed", "is_rerouted", "is_relocated"))], F.min(distance).alias("moved_by")
    )
