"""Named spatial and model queries over located localities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postalytics.operators import areas, frequent, graph, learn, outlines, refine, spatial
from postalytics.sources import tables


def _loc(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.localities(spark, data_dir)


def _with_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine.with_department(_loc(spark, data_dir))


def department_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of each department's located localities."""
    return spatial.bounding_boxes(_with_dept(spark, data_dir))


def department_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean point of each department's located localities."""
    return spatial.centroids(_with_dept(spark, data_dir))


def centroid_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean distance of located localities to their department's mean point."""
    return spatial.centroid_distance_stats(_with_dept(spark, data_dir))


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located localities more than one degree from their department's median point."""
    return spatial.coordinate_outliers(_with_dept(spark, data_dir), radius=1.0)


def grid_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located rows and municipalities per 0.1-degree grid cell."""
    return spatial.grid_density(_loc(spark, data_dir), cell=0.1)


def gps_fill_from_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlocated rows given the mean point of their postal code."""
    return spatial.fill_from_postal_code(_loc(spark, data_dir))


def commune_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative point per municipality."""
    return spatial.commune_points(_loc(spark, data_dir))


def nearest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct located point, its nearest other distinct point."""
    return spatial.nearest_points(_loc(spark, data_dir))


def neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct located point, located rows within 0.01 degree."""
    return spatial.neighbour_counts(_loc(spark, data_dir), radius=0.01)


def postal_code_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities grouped into components linked by shared postal codes."""
    return graph.components(_loc(spark, data_dir))


def locality_clusters_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located localities in twelve k-means geographic clusters."""
    return learn.kmeans_clusters(_loc(spark, data_dir), k=12)


def department_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department predicted from coordinates for every labelled located row."""
    return learn.classify_departments(_loc(spark, data_dir))


def suspect_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located rows whose postal code probably names the wrong department."""
    return learn.suspect_postal_codes(_loc(spark, data_dir))


def approx_top_commune_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised municipality names found in at least one percent of rows."""
    return frequent.frequent_names(_loc(spark, data_dir), share=0.01)


def built_up_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense groups of located points of any shape, told apart from the scattered places around them."""
    return areas.built_up_areas(_loc(spark, data_dir))


def department_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corners of each department's outline around the points of its municipalities."""
    return outlines.department_outlines(_loc(spark, data_dir))
