"""Named queries that write to storage and read the result back.

Outputs go to a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``), so the returned lazy DataFrames can still read
them after the call returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postalytics import schemas as S
from postalytics.operators import refine, summaries
from postalytics.plans import jobs
from postalytics.runtime import work_path
from postalytics.sources import catalog, files, tables

REFINED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in [S.CODE_INSEE, S.NAME, S.CODE_POSTAL, S.LINE_5, S.ROUTING_LABEL]]
    + [
        T.StructField(S.LATITUDE, T.DoubleType(), True),
        T.StructField(S.LONGITUDE, T.DoubleType(), True),
        T.StructField(S.DEPARTMENT, T.StringType(), True),
    ]
)


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The locality table written to Parquet (replacing earlier output) and read back."""
    path = work_path(spark, "localities-parquet")
    files.write_parquet(tables.localities(spark, data_dir), path)
    return files.read_parquet(spark, path)


def people_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people table written to Parquet (replacing earlier output) and read back."""
    path = work_path(spark, "people-parquet")
    files.write_parquet(tables.people(spark, data_dir), path)
    return files.read_parquet(spark, path, S.PEOPLE_SCHEMA)


def people_managed_table(spark: SparkSession, data_dir: str, name: str = "postal_people") -> DataFrame:
    """The people table saved as a managed catalog table and read back through the catalog."""
    people = tables.people(spark, data_dir).select(
        *[F.col(f.name).cast(f.dataType) for f in S.PEOPLE_SCHEMA.fields]
    )
    return spark.table(catalog.save_managed(people, name))


def ranking_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department counts written as headerless CSV and read back with a declared schema."""
    path = work_path(spark, "department-counts-csv")
    counts = summaries.department_counts(refine.with_department(tables.localities(spark, data_dir)))
    files.write_csv(counts.select(S.DEPARTMENT, S.COUNT), path)
    return files.read_counts(spark, path)


def ranking_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking written as one CSV file in order, read back with line positions."""
    path = work_path(spark, "department-ranking-csv")
    counts = summaries.department_counts(refine.with_department(tables.localities(spark, data_dir)))
    jobs.write_ranking(counts, path)
    back = files.read_counts(spark, path).withColumn("_line", F.monotonically_increasing_id())
    return back.select(
        F.row_number().over(Window.orderBy("_line")).cast("long").alias("position"), S.DEPARTMENT, S.COUNT
    )


def refined_write_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined localities written partitioned by department and read back whole.

    Rows are rebalanced by department first: small departments fill one file
    and a dominant one is split over several, so the number of files follows
    the data and not the number of input tasks.
    The read declares the schema so department folder names such as
    ``01`` stay text.
    """
    path = work_path(spark, "refined-by-department")
    refined = refine.refined(tables.localities(spark, data_dir))
    files.write_parquet(refined.hint("rebalance", S.DEPARTMENT), path, partition_by=[S.DEPARTMENT])
    return files.read_parquet(spark, path, REFINED_SCHEMA)


def locality_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every locality row checked; valid rows and quarantined rows written apart."""
    out = jobs.JobOutputs(work_path(spark, "validation"))
    return jobs.validate_and_split(spark, tables.localities(spark, data_dir), out)


def extract_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract line classified; lines with a wrong field count written to quarantine."""
    from postalytics.plans import quality

    path = work_path(spark, "extract-lines")
    files.write_parquet(quality.extract_line_status(spark, data_dir), path)
    status = files.read_parquet(spark, path)
    files.write_parquet(status.where(F.col("status") == "bad_field_count"), path + "-quarantine")
    return status


def full_locality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job over the locality table; returns the statistics it wrote."""
    out = jobs.JobOutputs(work_path(spark, "locality-job"))
    return jobs.locality_job(spark, tables.localities(spark, data_dir), out)


def udf_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job variant with the per-row department function; returns the ranking it wrote."""
    out = jobs.JobOutputs(work_path(spark, "udf-rule-job"))
    return jobs.udf_rule_job(spark, tables.localities(spark, data_dir), out)


def rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Native versus per-row department rule, rows and agreements per department."""
    return jobs.rule_agreement(tables.localities(spark, data_dir))


def department_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per department: counts, coverage, seat distances and residents."""
    return jobs.department_summary(tables.localities(spark, data_dir), tables.people(spark, data_dir))


def commune_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A clean directory of municipalities, one row each; rows without a valid code are set aside."""
    out = jobs.JobOutputs(work_path(spark, "commune-directory"))
    return jobs.commune_directory_job(spark, tables.localities(spark, data_dir), out)


def locality_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Localities with codes restored and swapped coordinates put right; hopeless rows are set aside."""
    out = jobs.JobOutputs(work_path(spark, "locality-repair"))
    return jobs.locality_repair_job(spark, tables.localities(spark, data_dir), out)


def map_tiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located localities stored in map tiles of limited size, so that a map view reads only the tiles it shows."""
    return jobs.map_tiles_job(spark, tables.localities(spark, data_dir), jobs.JobOutputs(work_path(spark, "map-tiles")))


def release_publication_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each release published department by department; an incomplete one never replaces good data."""
    out = jobs.JobOutputs(work_path(spark, "publication"))
    return jobs.release_publication_job(spark, tables.postal_releases(spark, data_dir), out)
