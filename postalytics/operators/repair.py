"""Repair of raw locality rows: codes restored, swapped coordinates put right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import geo, postal, text
from postalytics.operators.directory import median_points, valid_insee_code
from postalytics.operators.refine import split_coordinates
from postalytics.runtime import bounded_broadcast, materialize

REPAIRED_COLUMNS = ["code_insee", "name", "postal_code", S.LINE_5, S.LATITUDE, S.LONGITUDE]


def repaired_localities(df: DataFrame) -> DataFrame:
    """Every row with its repaired columns beside the six raw ones.

    A missing municipality code is taken from rows with the same name and
    postal code when these agree on one.  Coordinates change places when
    that brings them nearer to the municipality's median point.  Rows beyond
    repair keep a NULL ``code_insee`` or ``postal_code``.
    """
    name = text.normalized_name(S.NAME)
    rows = df.withColumn("valid_code", valid_insee_code()).withColumn("name", name).withColumn(
        "postal_code", postal.repaired_postal_code(S.CODE_POSTAL)
    )
    rows = materialize(split_coordinates(rows.withColumn("name", F.when(F.col("name") != "", F.col("name"))), keep_text=True))
    known = rows.where("valid_code is not null and name is not null and postal_code is not null")
    known = known.groupBy("name", "postal_code").agg(F.min("valid_code").alias("only_code"), F.max("valid_code").alias("_last"))
    known = bounded_broadcast(known.where("only_code = _last").drop("_last"))
    points = median_points(rows, "valid_code", materialized=True).select(
        F.col("valid_code").alias("code_insee"), F.col(S.LATITUDE).alias("_lat"), F.col(S.LONGITUDE).alias("_lon")
    )
    out = rows.join(known, ["name", "postal_code"], "left").withColumn("code_insee", F.coalesce("valid_code", "only_code"))
    out = out.join(bounded_broadcast(points), "code_insee", "left")
    both = F.col(S.LATITUDE).isNotNull() & F.col(S.LONGITUDE).isNotNull()
    out = out.withColumns({axis: F.when(both, F.col(axis)) for axis in (S.LATITUDE, S.LONGITUDE)})
    straight = geo.planar_distance(S.LATITUDE, S.LONGITUDE, "_lat", "_lon")
    swapped = F.coalesce(geo.planar_distance(S.LONGITUDE, S.LATITUDE, "_lat", "_lon") < straight, F.lit(False))
    return out.withColumn("_swapped", swapped).select(
        "code_insee", "name", "postal_code",
        F.when(F.col("_swapped"), F.col(S.LONGITUDE)).otherwise(F.col(S.LATITUDE)).alias(S.LATITUDE),
        F.when(F.col("_swapped"), F.col(S.LATITUDE)).otherwise(F.col(S.LONGITUDE)).alias(S.LONGITUDE),
        *S.RAW_COLUMNS,
    )
