"""Successive full releases of the postal file: what changed, and how long each row was listed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import postal
from postalytics.operators.directory import valid_insee_code
from postalytics.runtime import bounded_broadcast, materialize


def _numbered(releases: DataFrame) -> DataFrame:
    """The distinct ``released_on`` dates with their ``position`` in date order, from 0; one row per release."""
    dates = releases.select("released_on").distinct()
    return bounded_broadcast(dates.withColumn("position", F.row_number().over(Window.orderBy("released_on")) - 1))


def release_changes(rows: DataFrame, releases: DataFrame) -> DataFrame:
    """Entries added, removed or updated from each of ``releases`` to the next.

    ``rows`` holds the six raw columns and ``released_on``.  Every row counts
    for its own release and as the state before the following one, so that
    sums per entry tell how many of its distinct contents went, came and
    stayed; no entry's contents are gathered.
    """
    dates = _numbered(releases)
    content = [c for c in S.RAW_COLUMNS if c not in S.ENTRY_KEY]
    seen = rows.join(dates, "released_on").withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1))))
    seen = seen.groupBy((F.col("position") + F.col("shift")).alias("position"), *S.ENTRY_KEY, *content).agg(
        F.max((F.col("shift") == 1).cast("long")).alias("before"), F.max((F.col("shift") == 0).cast("long")).alias("after")
    )
    entries = seen.groupBy("position", *S.ENTRY_KEY).agg(
        F.sum("before").alias("nb_before"), F.sum("after").alias("nb_after"), F.sum(F.col("before") * F.col("after")).alias("same")
    )
    kind = (
        F.when(F.col("nb_before") == 0, "add").when(F.col("nb_after") == 0, "remove")
        .when(F.col("same") < F.greatest("nb_before", "nb_after"), "update")
    )
    changed = entries.withColumn("change_type", kind).where("change_type is not null and position > 0")
    return changed.join(dates, "position").select("released_on", *S.ENTRY_KEY, "change_type", "nb_before", "nb_after")


def people_in_changed_communes(rows: DataFrame, releases: DataFrame, people: DataFrame) -> DataFrame:
    """Per release but the first, the municipalities with a changed entry and how many people may live there.

    Those are the people with a postal code that any entry of a changed
    municipality has in the release or in the one before; each counts once.
    People are counted per code first, of which there are fewer than 100,000.
    """
    dates = _numbered(releases)
    changed = release_changes(rows, releases).withColumn("commune", valid_insee_code())
    changed = materialize(changed.where("commune is not null").select("released_on", "commune").distinct())
    codes = rows.select("released_on", valid_insee_code().alias("commune"), postal.repaired_postal_code(S.CODE_POSTAL).alias("code"))
    codes = codes.where("commune is not null and code is not null").distinct().join(dates, "released_on").drop("released_on")
    codes = codes.select("commune", "code", F.explode(F.array(F.col("position"), F.col("position") + 1)).alias("position"))
    codes = codes.join(dates, "position").join(changed, ["released_on", "commune"]).select("released_on", "code").distinct()
    residents = people.groupBy(postal.zip_to_postal_code("ZipCode").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    affected = codes.join(bounded_broadcast(residents), "code").groupBy("released_on").agg(F.sum("n").alias("nb_people"))
    communes = changed.groupBy("released_on").agg(F.count(F.lit(1)).alias("nb_communes"))
    out = dates.where("position > 0").join(communes, "released_on", "left").join(affected, "released_on", "left")
    return out.select("released_on", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("nb_communes", "nb_people")])


def publication_decisions(rows: DataFrame, releases: DataFrame, percent: int = 90) -> DataFrame:
    """Which departments of which releases replace the published rows, taken in date order.

    ``rows`` has ``released_on``, ``departement`` and the entry key.  A
    department is published if it lists at least ``percent`` of the entries
    that are published for it, or if none are.  Only counts are followed
    through the releases, one per department and release.
    """
    listed = rows.select("released_on", S.DEPARTMENT, *S.ENTRY_KEY).distinct()
    listed = listed.groupBy("released_on", S.DEPARTMENT).agg(F.count(F.lit(1)).alias("n"))
    dates = [r[0] for r in releases.select("released_on").distinct().collect()]  # one a month
    every = listed.select(S.DEPARTMENT).distinct().select(
        F.explode(F.array(*map(F.lit, dates)).cast("array<date>")).alias("released_on"), S.DEPARTMENT, F.lit(0).cast("long").alias("n")
    )
    steps = listed.unionByName(every).groupBy("released_on", S.DEPARTMENT).agg(F.sum("n").alias("nb_listed"))
    steps = steps.groupBy(S.DEPARTMENT).agg(F.sort_array(F.collect_list(F.struct("released_on", "nb_listed"))).alias("steps"))
    row = "struct<released_on:date,nb_published:bigint,nb_listed:bigint,is_published:boolean>"
    start = F.struct(F.lit(0).cast("long").alias("published"), F.array().cast(f"array<{row}>").alias("done"))

    def follow(state: Column, step: Column) -> Column:
        accepted = step["nb_listed"] * 100 >= state["published"] * percent
        done = F.struct(step["released_on"], state["published"], step["nb_listed"], accepted).cast(row)
        return F.struct(
            F.when(accepted, step["nb_listed"]).otherwise(state["published"]).alias("published"),
            F.concat(state["done"], F.array(done)).alias("done"),
        )

    followed = steps.select(S.DEPARTMENT, F.inline(F.aggregate("steps", start, follow)["done"]))
    return followed.where("nb_listed > 0 or nb_published > 0").select(
        "released_on", S.DEPARTMENT, "nb_published", "nb_listed", "is_published"
    )


def rows_with_releases(rows: DataFrame) -> DataFrame:
    """Each distinct row once, with the dates of the releases that list it as ``releases``."""
    return rows.groupBy(*S.RAW_COLUMNS).agg(F.collect_set("released_on").alias("releases"))


def merged_releases(*parts: DataFrame) -> DataFrame:
    """Results of :func:`rows_with_releases` over several sets of files as one."""
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    dates = F.array_distinct(F.flatten(F.collect_list("releases")))
    return whole.groupBy(*S.RAW_COLUMNS).agg(dates.alias("releases"))


def listing_history(listed: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """One row per distinct row and unbroken run of releases that list it.

    ``releases`` holds every ``released_on`` date; without it, a release that
    lists no row at all is not known and interrupts no run.
    """
    if releases is None:
        releases = listed.select(F.explode("releases").alias("released_on"))
    dates = _numbered(releases)
    last = dates.agg(F.max("position")).first()[0]
    # Within a run both the release's position and its place among the row's own releases go up by one.
    own = listed.select(*S.RAW_COLUMNS, F.posexplode(F.array_sort("releases")).alias("place", "released_on"))
    runs = own.join(dates, "released_on").groupBy(*S.RAW_COLUMNS, (F.col("position") - F.col("place")).alias("run")).agg(
        F.min("released_on").alias("first_release"), F.max("released_on").alias("last_release"), F.max("position").alias("end")
    )
    return runs.select(*S.RAW_COLUMNS, "first_release", "last_release", (F.col("end") == F.lit(last)).alias("is_current"))
