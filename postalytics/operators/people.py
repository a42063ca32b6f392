"""People with postal codes: departments, matches against localities, duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import geo, postal, text
from postalytics.operators.directory import median_points
from postalytics.operators.quantiles import group_quantile
from postalytics.operators.refine import split_coordinates
from postalytics.runtime import bounded_broadcast

PEOPLE_COLUMNS = ["FirstName", "LastName", "Age", "ZipCode"]


def with_department(people: DataFrame) -> DataFrame:
    """Append the five-character ``code_postal`` and its ``departement``."""
    out = people.withColumn(S.CODE_POSTAL, postal.zip_to_postal_code("ZipCode"))
    return out.withColumn(S.DEPARTMENT, postal.department(S.CODE_POSTAL))


def per_department(people: DataFrame) -> DataFrame:
    """Per department: people, people with a plausible age, mean and lower-median age."""
    rows = with_department(people).withColumn(
        "_age", F.when(F.col("Age").between(0, 120), F.col("Age"))
    )
    out = group_quantile(
        rows,
        [S.DEPARTMENT],
        "_age",
        0.5,
        name="median_age",
        count_name="nb_valid_age",
        extra_aggs=[F.count(F.lit(1)).alias("nb_people"), F.avg("_age").alias("avg_age")],
    )
    return out.select(S.DEPARTMENT, "nb_people", "nb_valid_age", "avg_age", F.col("median_age").cast("long"))


def postal_code_index(localities: DataFrame) -> DataFrame:
    """Per trimmed postal code: locality rows and distinct municipality codes."""
    g = localities.withColumn("_cp", postal.trimmed(S.CODE_POSTAL)).where(F.col("_cp").isNotNull())
    return g.groupBy("_cp").agg(
        F.count(F.lit(1)).alias("nb_localities"), F.count_distinct(S.CODE_INSEE).alias("nb_communes")
    )


def locality_matches(people: DataFrame, localities: DataFrame) -> DataFrame:
    """Each person with the locality rows and municipalities sharing their postal code.

    Localities are aggregated per postal code before the join, so the join
    sees one row per code however many localities share it; that index is
    broadcast when its measured size allows, so people concentrated on a
    few codes do not pile into one task.
    """
    index = bounded_broadcast(postal_code_index(localities))
    p = with_department(people).drop(S.DEPARTMENT)
    joined = p.join(index, p[S.CODE_POSTAL] == index["_cp"], "left")
    return joined.select(
        *[p[c] for c in PEOPLE_COLUMNS + [S.CODE_POSTAL]],
        F.coalesce(F.col("nb_localities"), F.lit(0)).alias("nb_localities"),
        F.coalesce(F.col("nb_communes"), F.lit(0)).alias("nb_communes"),
    )


def unmatched(people: DataFrame, localities: DataFrame) -> DataFrame:
    """People whose postal code is invalid, or unknown to the locality table."""
    codes = localities.select(postal.trimmed(S.CODE_POSTAL).alias("_cp")).where(F.col("_cp").isNotNull()).distinct()
    codes = bounded_broadcast(codes)
    p = with_department(people)
    invalid = p.where(F.col(S.CODE_POSTAL).isNull()).select(*PEOPLE_COLUMNS, F.lit("invalid").alias("reason"))
    valid = p.where(F.col(S.CODE_POSTAL).isNotNull())
    unknown = valid.join(codes, valid[S.CODE_POSTAL] == codes["_cp"], "left_anti").select(
        *PEOPLE_COLUMNS, F.lit("unknown").alias("reason")
    )
    return invalid.unionByName(unknown)


def _area() -> Column:
    """Department of a five-digit postal code, with three digits overseas."""
    area = postal.department(S.CODE_POSTAL, postal.CORRECTED_CORSICA_RANGES)
    return F.when(area == "97", F.substring(S.CODE_POSTAL, 1, 3)).otherwise(area)


def postal_code_places(localities: DataFrame) -> DataFrame:
    """The median point of each five-digit postal code that has a located row."""
    rows = localities.withColumn("_code", postal.repaired_postal_code(S.CODE_POSTAL))
    return bounded_broadcast(median_points(split_coordinates(rows), "_code").withColumnRenamed("_code", S.CODE_POSTAL))


def prefectures(places: DataFrame) -> list[Row]:
    """``dept``, ``lat`` and ``lon`` of each department's smallest placed code; five digits allow 112 departments."""
    place = F.struct(S.CODE_POSTAL, F.col(S.LATITUDE).alias("lat"), F.col(S.LONGITUDE).alias("lon"))
    return places.groupBy(_area().alias("dept")).agg(F.min(place).alias("seat")).select("dept", "seat.lat", "seat.lon").collect()


def prefecture_access(people: DataFrame, localities: DataFrame) -> DataFrame:
    """Per department, its residents' mean distance to their prefecture and how many live nearer to another's.

    People are counted per postal code first, so only codes are compared
    with prefectures, which fit into one constant.
    """
    places, area = postal_code_places(localities), _area()
    seats = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in seat.asDict().items()]) for seat in prefectures(places)])
    seats = seats.cast("array<struct<dept:string,lat:double,lon:double>>")

    codes = people.groupBy(postal.zip_to_postal_code("ZipCode").alias(S.CODE_POSTAL)).agg(F.count(F.lit(1)).alias("n"))
    codes = codes.where(F.col(S.CODE_POSTAL).isNotNull()).join(places, S.CODE_POSTAL, "left").withColumn(S.DEPARTMENT, area)

    def distances(own: bool) -> Column:
        chosen = F.filter(seats, lambda s: (s["dept"] == F.col(S.DEPARTMENT)) == F.lit(own))
        return F.array_min(F.transform(chosen, lambda s: geo.planar_distance(S.LATITUDE, S.LONGITUDE, s["lat"], s["lon"])))

    codes = codes.withColumn("own", distances(True)).withColumn("other", distances(False))
    placed = F.coalesce(F.sum(F.when(F.col("own").isNotNull(), F.col("n"))), F.lit(0))
    return codes.groupBy(S.DEPARTMENT).agg(
        F.sum("n").alias("nb_people"),
        placed.alias("nb_placed"),
        F.try_divide(F.sum(F.col("own") * F.col("n")), placed).alias("dist_avg"),
        F.coalesce(F.sum(F.when(F.col("other") < F.col("own"), F.col("n"))), F.lit(0)).alias("nb_nearer_elsewhere"),
    )


def name_duplicates(people: DataFrame) -> DataFrame:
    """People recorded several times under spellings differing only by case or spacing."""
    rows = people.where(F.col("FirstName").isNotNull() & F.col("LastName").isNotNull())
    rows = rows.withColumn("first_name", text.normalized_person_name("FirstName")).withColumn(
        "last_name", text.normalized_person_name("LastName")
    )
    grouped = rows.groupBy("first_name", "last_name", "ZipCode").agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.count_distinct("FirstName", "LastName").alias("nb_spellings"),
    )
    return grouped.where(F.col("nb_rows") >= 2)
