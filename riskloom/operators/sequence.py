"""Consecutive row ids (1..N) without pulling all rows into one task.

A global ``ROW_NUMBER()`` with no partition sends every row to a single
task.  Here each row's position inside its input partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33), and per-partition row counts -- one small row per
partition -- give each partition's offset.  Ordered numbering by a key adds
per-key offsets from per-key counts, and splits each key by input partition
so a key holding a large share of the rows is still numbered in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33


def _with_position(df: DataFrame) -> DataFrame:
    mid = F.monotonically_increasing_id()
    return (
        df.withColumn("__mid", mid)
        .withColumn("__pid", F.shiftright(F.col("__mid"), _POS_BITS))
        .withColumn("__pos", F.col("__mid") - F.shiftleft(F.col("__pid"), _POS_BITS))
    )


def consecutive_ids(df: DataFrame, name: str = "id", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... over all rows, in no particular order.

    The ids are exactly ``start .. start+N-1``.  The input must be read the
    same way twice (a scan with filters and projections, no shuffle), which
    holds for the feed scans this is used on.
    """
    positioned = _with_position(df)
    counts = positioned.groupBy("__pid").agg(F.count("*").alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("__pid", "__offset")
    out = positioned.join(F.broadcast(offsets), "__pid")
    return out.withColumn(name, (F.col("__offset") + F.col("__pos") + F.lit(start)).cast("long")).drop(
        "__mid", "__pid", "__pos", "__offset"
    )


def ordered_ids(df: DataFrame, key: Column, name: str = "id") -> DataFrame:
    """Add ``name`` = 1..N numbered by ``key`` descending, NULL last.

    Rows with equal keys take consecutive ids in any order.  The per-key
    offsets need one small window over the distinct keys; rows of one key
    are numbered per input partition, so a hot key is not one task.
    """
    # The key's text and a NULL flag stand for the key, so the join and the
    # numbering below need the same distribution and rows move once.
    keyed = df.withColumn("__key", key)
    positioned = _with_position(
        keyed.withColumn("__none", F.col("__key").isNull()).withColumn("__text", F.coalesce(F.col("__key").cast("string"), F.lit("")))
    )
    # One row per key and input partition.  It is read twice below; each
    # read scans only the key column, so nothing is materialised.
    per_part = positioned.groupBy("__key", "__pid").agg(F.count("*").alias("__n"))
    key_order = F.col("__key").desc_nulls_last()
    per_key = per_part.groupBy("__key").agg(F.sum("__n").alias("__kn"))
    key_offsets = per_key.withColumn(
        "__koff",
        F.coalesce(
            F.sum("__kn").over(Window.orderBy(key_order).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__key", "__koff")
    part_offsets = per_part.withColumn(
        "__poff",
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy("__key").orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    ko = key_offsets.withColumnRenamed("__key", "__kkey")
    part_offsets = part_offsets.join(ko, part_offsets["__key"].eqNullSafe(ko["__kkey"])).select(
        F.col("__key").isNull().alias("__none"),
        F.coalesce(F.col("__key").cast("string"), F.lit("")).alias("__text"),
        "__pid",
        (F.col("__koff") + F.col("__poff")).alias("__off"),
    )
    rank_in_part = F.row_number().over(Window.partitionBy("__none", "__text", "__pid").orderBy("__pos"))
    joined = positioned.join(part_offsets, ["__none", "__text", "__pid"])
    return joined.withColumn(name, (F.col("__off") + rank_in_part).cast("long")).drop(
        "__key", "__none", "__text", "__mid", "__pid", "__pos", "__off"
    )
