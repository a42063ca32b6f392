"""One clean row per municipality from the raw locality table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import checks, postal, text
from postalytics.operators.quantiles import group_quantile
from postalytics.operators.refine import split_coordinates
from postalytics.runtime import materialize


def valid_insee_code() -> Column:
    """The municipality code trimmed and in upper case, NULL unless it is well formed."""
    code = F.upper(postal.trimmed(S.CODE_INSEE))
    return F.when(checks.insee_code_ok(code), code)


def commune_names(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """The most frequent normalised name of each ``code_insee``, ties to the smallest.

    A row with a ``weight`` counts that many times.
    """
    times = F.sum(weight) if weight else F.count(F.lit(1))
    spellings = rows.where(F.col(S.NAME).isNotNull()).groupBy("code_insee", S.NAME).agg(times.alias("n"))
    names = spellings.withColumn("name", text.normalized_name(S.NAME)).where("name != ''")
    names = names.groupBy("code_insee", "name").agg(F.sum("n").alias("n"))
    return names.groupBy("code_insee").agg(F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"].alias("name"))


def median_points(rows: DataFrame, key: str, materialized: bool = False) -> DataFrame:
    """Lower median latitude and longitude of each ``key`` over its rows with both numbers.

    Both medians are found in the same passes over the points, which are
    stored first unless ``materialized`` says that ``rows`` already are.
    """
    axes = [S.LATITUDE, S.LONGITUDE]
    points = rows.select(key, *axes).dropna()
    points = points if materialized else materialize(points)
    points = points.unpivot(key, axes, "axis", "degrees")
    medians = group_quantile(points, [key, "axis"], "degrees", 0.5, materialized=True, apart="axis")
    return medians.groupBy(key).agg(*[F.max(F.when(F.col("axis") == axis, F.col("quantile"))).alias(axis) for axis in axes])


def insee_department() -> Column:
    """Department of ``code_insee``: two characters, or three overseas."""
    two = F.substring("code_insee", 1, 2)
    return F.when(two == "97", F.substring("code_insee", 1, 3)).otherwise(two)


def commune_directory(df: DataFrame) -> DataFrame:
    """Each municipality's usual name, department, postal codes, median point and rows.

    Rows without a valid municipality code are left out.  The name is the
    most frequent normalised one, ties to the smallest.  Every aggregate is
    combined partially, so a municipality with very many rows costs one row
    per map task, and the medians are found without gathering its rows.
    """
    rows = df.withColumn("code_insee", valid_insee_code()).where("code_insee is not null")
    rows = materialize(split_coordinates(rows).select("code_insee", S.NAME, S.CODE_POSTAL, S.LATITUDE, S.LONGITUDE))
    # Names and postal codes repeat within a municipality, so both are taken from their counts.
    entries = materialize(rows.groupBy("code_insee", S.NAME, S.CODE_POSTAL).agg(F.count(F.lit(1)).alias("nb_rows")))
    communes = entries.groupBy("code_insee").agg(
        F.sort_array(F.collect_set(postal.repaired_postal_code(S.CODE_POSTAL))).alias("postal_codes"),
        F.sum("nb_rows").alias("nb_rows"),
    )
    out = communes.join(commune_names(entries, "nb_rows"), "code_insee", "left").join(median_points(rows, "code_insee", materialized=True), "code_insee", "left")
    return out.select(
        "code_insee", "name", insee_department().alias(S.DEPARTMENT), "postal_codes", S.LATITUDE, S.LONGITUDE, "nb_rows"
    )


def confusable_names(df: DataFrame) -> DataFrame:
    """Pairs of municipality names that one inserted, deleted or replaced character turns into each other.

    Two names are a typing error apart when they are equal without the
    character at one place, or one equals the other without a character.
    Both are equi-joins on shortened names, so the work follows the number
    of names and their length, not the number of pairs of names.
    """
    rows = df.withColumn("code_insee", valid_insee_code()).where("code_insee is not null")
    names = commune_names(rows).groupBy("name").agg(
        F.count(F.lit(1)).alias("communes"), F.collect_set(insee_department()).alias("departments")
    )
    names = materialize(names)
    shortened = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place"))
    rest = F.concat(F.expr("substring(name, 1, place - 1)"), F.expr("substring(name, place + 1)"))
    shortened = materialize(shortened.select("name", "place", rest.alias("rest")))
    other = shortened.select(F.col("name").alias("other"), "place", "rest")
    replaced = shortened.join(other, ["place", "rest"]).where("name < other").select("name", "other")
    deleted = shortened.join(names.select(F.col("name").alias("rest")), "rest").select("name", F.col("rest").alias("other"))
    pairs = replaced.unionByName(deleted).select(F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b")).distinct()
    for side in "ab":
        pairs = pairs.join(names.select(*[F.col(c).alias(f"{c}_{side}") for c in names.columns]), f"name_{side}")
    shared = F.size(F.array_intersect("departments_a", "departments_b")).cast("long")
    return pairs.select(
        "name_a", "name_b", F.col("communes_a").alias("nb_communes_a"), F.col("communes_b").alias("nb_communes_b"),
        shared.alias("nb_shared_departements"),
    )
