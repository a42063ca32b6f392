"""Named queries over the people table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postalytics.operators import people as P
from postalytics.operators import sites
from postalytics.sources import tables


def people_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person with a five-character postal code and its department."""
    return P.with_department(tables.people(spark, data_dir))


def people_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per department with mean and lower-median age."""
    return P.per_department(tables.people(spark, data_dir))


def people_locality_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person with the locality rows and municipalities sharing their postal code."""
    return P.locality_matches(tables.people(spark, data_dir), tables.localities(spark, data_dir))


def people_unmatched_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose postal code is invalid or unknown to the locality table."""
    return P.unmatched(tables.people(spark, data_dir), tables.localities(spark, data_dir))


def people_prefecture_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each department's residents live from their prefecture."""
    return P.prefecture_access(tables.people(spark, data_dir), tables.localities(spark, data_dir))


def people_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """People recorded more than once under spellings differing by case or spacing."""
    return P.name_duplicates(tables.people(spark, data_dir))


def new_office_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten places where a further office would shorten residents' way most, given one in every prefecture."""
    return sites.new_office_sites(tables.people(spark, data_dir), tables.localities(spark, data_dir))
