"""Tables in the catalog that every run replaces.

A run writes its rows to a new folder and then points the table at it, so a
reader sees the old rows or the new ones, never a mixture, and a run that is
stopped part way changes nothing.  No run removes another's files; that is
left to the storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import shared_folder

TABLES_FOLDER = "riskloom_tables"


def write_snapshot(df: DataFrame, path: str, *partition_cols: str) -> str:
    """Write ``df`` to a new folder below ``path`` and return that folder."""
    target = new_folder(path)
    df.write.mode("errorifexists").partitionBy(*partition_cols).parquet(target)
    return target


def new_folder(path: str) -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{path.rstrip('/')}/{now}-{uuid.uuid4().hex[:8]}"


def point_table(spark: SparkSession, name: str, folder: str) -> None:
    """Let the table ``name`` show the Parquet files in ``folder``."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet")


def publish_snapshot(df: DataFrame, path: str) -> str:
    """Replace the table named like the last part of ``path`` by ``df``; return the folder written below ``path``."""
    target = write_snapshot(df, path)
    point_table(df.sparkSession, path.rstrip("/").rsplit("/", 1)[-1], target)
    return target


def as_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the table ``name`` by ``df`` and return the rows as written."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(publish_snapshot(df, f"{shared_folder(spark)}/{TABLES_FOLDER}/{name}"))


def publish_days(df: DataFrame, path: str, day: str) -> str:
    """Replace the days that ``df`` holds in the table named like the last part of ``path``; keep all others.

    The new rows are written first, then the table's other days are copied
    beside them, and the table is pointed at both.
    """
    spark, name = df.sparkSession, path.rstrip("/").rsplit("/", 1)[-1]
    target = write_snapshot(df, path)
    if spark.catalog.tableExists(name):
        written = spark.read.schema(df.schema).parquet(target).select(day).distinct()
        spark.table(name).join(F.broadcast(written), day, "left_anti").select(*df.columns).write.mode("append").parquet(target)
    point_table(spark, name, target)
    return target


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a live (recomputed on every read) temporary view."""
    df.createOrReplaceTempView(name)
    return df
