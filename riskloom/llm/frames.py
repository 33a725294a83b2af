"""Helpers that several training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a few small columns that are safe to hold in every executor.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``.

    Only a session without one gets a folder below its warehouse.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored where every executor can read it again."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_counted(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if a count shows that it is small.

    ``df`` should be cheap to count and narrow, such as a checkpointed table
    of keys.  A larger one is returned as it is and joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def broadcast_measured(df: DataFrame, bytes_of_row: Column, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if its rows, measured by ``bytes_of_row``, take at most ``max_bytes``.

    ``df`` is read twice, so it should be a stored table.
    """
    return F.broadcast(df) if (df.agg(F.sum(bytes_of_row)).first()[0] or 0) <= max_bytes else df
