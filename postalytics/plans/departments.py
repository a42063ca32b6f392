"""Named queries over the locality table: departments, counts and seat distances.

Each function takes a session and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.functions import postal
from postalytics.operators import anchor, refine, summaries
from postalytics.sources import tables


def _localities(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.localities(spark, data_dir)


def clean_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal code, municipality code, name and GPS text of every row."""
    return refine.clean(_localities(spark, data_dir))


def split_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS text replaced by numeric latitude and longitude."""
    return refine.split_coordinates(_localities(spark, data_dir))


def department_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department from the postal code with the default Corsica ranges, natively."""
    return refine.with_department(_localities(spark, data_dir))


def department_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department from the postal code with a per-row user function."""
    return refine.with_department_udf(_localities(spark, data_dir))


def department_corrected_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department with 2B ending at 20999, so 21-29 keep their codes."""
    return refine.with_department(_localities(spark, data_dir), ranges=postal.CORRECTED_CORSICA_RANGES)


def department_from_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department from range rules held as data: corrected Corsica and overseas."""
    return refine.with_department_from_ranges(
        _localities(spark, data_dir), tables.postal_ranges(spark, data_dir), ("corrected", "overseas")
    )


def corsica_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct department with its Corsica-folded value."""
    depts = refine.with_department(_localities(spark, data_dir)).select(S.DEPARTMENT).distinct()
    return depts.withColumn("departement_folded", postal.fold_corsica(S.DEPARTMENT))


def department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locality rows per department."""
    return summaries.department_counts(refine.with_department(_localities(spark, data_dir)))


def department_counts_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locality rows per department with Corsica folded into 20."""
    df = refine.with_folded_department(refine.with_department(_localities(spark, data_dir)))
    return summaries.department_counts(df)


def department_counts_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locality rows per department under the corrected Corsica ranges."""
    df = refine.with_department(_localities(spark, data_dir), ranges=postal.CORRECTED_CORSICA_RANGES)
    return summaries.department_counts(df)


def department_counts_overseas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locality rows per department with corrected Corsica and overseas ranges."""
    return summaries.department_counts(department_from_ranges(spark, data_dir))


def department_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments by row count, largest first, ties by department, with position."""
    return summaries.ranked(department_counts(spark, data_dir))


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten departments with the most locality rows."""
    return summaries.top(department_ranking(spark, data_dir), 10)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the locality table."""
    return summaries.preview(_localities(spark, data_dir), 5)


def located_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mainland rows with usable coordinates."""
    return refine.located_mainland(_localities(spark, data_dir))


def _with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine.with_department(_localities(spark, data_dir))


def department_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's seat: smallest located postal code and its GPS text."""
    return anchor.department_seats(_with_department(spark, data_dir))


def prefecture_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with the GPS text of its department's seat."""
    return anchor.with_seat_anchor(_with_department(spark, data_dir))


def prefecture_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its seat and its planar distance to it in degrees."""
    return anchor.with_seat_distance(_with_department(spark, data_dir))


def distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, approximate median and mean seat distance (one pass, bounded rank error)."""
    return summaries.distance_stats_approx(prefecture_distance(spark, data_dir))


def distance_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, exact lower median and mean seat distance."""
    return summaries.distance_stats_exact(prefecture_distance(spark, data_dir))


def distance_stats_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its department's median and mean seat distance."""
    rows = prefecture_distance(spark, data_dir)
    return summaries.with_group_stats(rows, summaries.distance_stats_exact(rows))


def distance_stats_corsica_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat distance statistics with Corsica as one department with one seat."""
    df = refine.with_folded_department(_with_department(spark, data_dir))
    return summaries.distance_stats_exact(anchor.with_seat_distance(df))


def distance_stats_located_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat distance statistics leaving unlocated rows out instead of counting zero."""
    rows = anchor.with_seat_distance(_with_department(spark, data_dir), unlocated_as_zero=False)
    stats = summaries.distance_stats_exact(rows, with_count="nb_located")
    return stats.select(S.DEPARTMENT, "dist_mean", "dist_avg", "nb_located")


def great_circle_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, lower median and mean haversine distance to the seat in km."""
    from postalytics.operators.quantiles import group_quantile

    rows = anchor.with_seat_distance_km(_with_department(spark, data_dir))
    return group_quantile(
        rows,
        [S.DEPARTMENT],
        "distance_km",
        0.5,
        name="dist_km_median",
        extra_aggs=[F.avg("distance_km").alias("dist_km_avg")],
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the seat distance per department."""
    return summaries.distance_deciles(prefecture_distance(spark, data_dir))
