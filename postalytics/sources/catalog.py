"""Catalog tables over postal data: external extract tables and managed tables.

External tables are declared with Spark's own ``USING csv`` syntax, which
works in the default catalog, skips each file's header line and reads
empty fields as NULL.  Dropping an external table removes only the catalog
entry; dropping a managed table removes its data too.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postalytics import schemas as S
from postalytics.runtime import path_exists

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_extract_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Declare an external table over a folder of ``;``-separated extract files.

    No data is copied; the first line of every file is skipped.  An
    existing declaration under ``name`` is replaced.
    """
    name = _ident(name)
    cols = ", ".join(f"`{c}` STRING" for c in S.RAW_COLUMNS)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING csv "
        f"OPTIONS (sep ';', header 'true', quote '\"', escape '\"', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', "
        f"mode 'PERMISSIVE', recursiveFileLookup 'true') "
        f"LOCATION {_quote(location)}"
    )
    return spark.table(name)


def scan(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of a catalog table through SQL."""
    return spark.sql(f"SELECT * FROM {_ident(name)}")


def save_managed(df: DataFrame, name: str) -> str:
    """Save ``df`` as a managed table, replacing an earlier one; returns the name to read it by.

    A catalog that lives only as long as its session forgets tables whose
    files stay.  Those files are not ours to remove, and Spark saves no managed
    table over them.  A table whose folder they occupy therefore goes into a
    database of its own, which has a new folder, and the returned name starts
    with that database.
    """
    spark, name = df.sparkSession, _ident(name)
    prefix = f"{name.lower()}_in_"
    databases = [d.name for d in spark.catalog.listDatabases(f"{prefix}*") if spark.catalog.tableExists(f"{d.name}.{name}")]
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "MANAGED":
        drop(spark, name)  # a mere declaration; its files stay
    folder = spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri
    if databases:
        name = f"{databases[0]}.{name}"
    elif not spark.catalog.tableExists(name) and path_exists(spark, f"{folder.rstrip('/')}/{name.lower()}"):
        database = prefix + uuid.uuid4().hex[:12]
        spark.sql(f"CREATE DATABASE {database}")
        name = f"{database}.{name}"
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return name


def is_listed(spark: SparkSession, name: str) -> bool:
    return any(t.name == name for t in spark.catalog.listTables())


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {_ident(name)} SET TBLPROPERTIES ({_quote(key)} = {_quote(value)})")


def get_property(spark: SparkSession, name: str, key: str) -> str | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {_ident(name)}").where(F.col("key") == key).collect()
    return rows[0]["value"] if rows else None


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location recorded for a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(name)}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def drop(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")


def lifecycle(spark: SparkSession, name: str, location: str, note: str = "postal extracts") -> DataFrame:
    """Declare, list, annotate, drop and redeclare an external extract table.

    Returns one row: the name, whether it was listed, the property read
    back before the drop, and the row count after redeclaring, which equals
    the first count because dropping an external table keeps its files.  A
    managed copy is also saved and dropped to confirm that dropping a
    managed table does remove its data.
    """
    declare_extract_table(spark, name, location)
    listed = is_listed(spark, name)
    set_property(spark, name, "comment_text", note)
    value = get_property(spark, name, "comment_text")
    managed = save_managed(scan(spark, name), f"{name}_managed")
    managed_files = table_location(spark, managed)
    drop(spark, managed)
    if managed_files and path_exists(spark, managed_files):
        raise RuntimeError(f"dropping managed table {managed} left its files at {managed_files}")
    drop(spark, name)
    if not path_exists(spark, location):
        raise RuntimeError(f"dropping external table {name} removed its files at {location}")
    declare_extract_table(spark, name, location)
    nb_rows = scan(spark, name).count()
    return spark.createDataFrame(
        [(name, listed, value, nb_rows)], "table_name string, listed boolean, property_value string, nb_rows bigint"
    )


def reconcile(file_view: DataFrame, table_view: DataFrame, columns=None) -> DataFrame:
    """Rows whose number of copies differs between two views of the same data.

    Both views must have the same column names and types.  Each differing
    row value appears once with ``side`` ('file_only' or 'table_only', where
    it is more frequent) and ``copies``, the absolute difference.  One
    partially aggregated pass over the union of both views.
    """
    cols = list(columns or S.RAW_COLUMNS)
    fs = [(f.name, f.dataType) for f in file_view.select(*cols).schema.fields]
    ts = [(f.name, f.dataType) for f in table_view.select(*cols).schema.fields]
    if fs != ts:
        raise ValueError(f"schemas differ: {fs} != {ts}")
    tagged = file_view.select(*cols, F.lit(1).alias("_s")).unionByName(table_view.select(*cols, F.lit(-1).alias("_s")))
    diff = tagged.groupBy(*cols).agg(F.sum("_s").alias("_d")).where(F.col("_d") != 0)
    return diff.select(
        *cols,
        F.when(F.col("_d") > 0, F.lit("file_only")).otherwise(F.lit("table_only")).alias("side"),
        F.abs(F.col("_d")).cast("long").alias("copies"),
    )
