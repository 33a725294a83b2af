"""Gap filling against fixed universes, without joins that multiply data.

A grid of entity x period is built by exploding the (fixed, parameter-sized)
entity list over the periods present, never by a cross join of two data
sides; each period's facts travel with it as a map, so the facts are read
once and need no join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def explode_members(df: DataFrame, members: Sequence[str], name: str) -> DataFrame:
    """One copy of each row of ``df`` per member, the member in column ``name``."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(m) for m in members])))


def members_frame(spark, members: Sequence[str], name: str) -> DataFrame:
    """A one-column frame of the fixed ``members``, made by a generator."""
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(m) for m in members])).alias(name)
    )


def missing_members(
    df: DataFrame, key: str, members: Sequence[str]
) -> DataFrame:
    """Members of the fixed list that have no row in ``df`` (a left anti-join).

    The right side is the distinct keys of ``df``: at most one row per
    member, so it is small even when ``df`` is not.
    """
    present = df.select(key).where(F.col(key).isNotNull()).distinct()
    universe = members_frame(df.sparkSession, members, key)
    return universe.join(present, key, "left_anti")


def pad_missing(df: DataFrame, key: str, members: Sequence[str]) -> DataFrame:
    """Append one all-NULL row (but ``key``) for each member without data.

    One probe row per member is unioned in and kept only when its member has
    no data row, counted by a window over the member's rows.  ``df`` is read
    once (an anti-join against its own keys would compute it twice).  Meant
    for aggregated inputs: the window holds all of one member's rows.
    """
    spark = df.sparkSession
    probes = spark.createDataFrame([(m,) for m in members], f"`{key}` string").withColumn(
        "__probe", F.lit(True)
    )
    both = df.withColumn("__probe", F.lit(False)).unionByName(probes, allowMissingColumns=True)
    data_rows = F.count(F.when(~F.col("__probe"), 1)).over(Window.partitionBy(key))
    counted = both.withColumn("__data_rows", data_rows)
    return counted.where(~F.col("__probe") | (F.col("__data_rows") == 0)).drop("__probe", "__data_rows")


def fill_from_periods(
    facts: DataFrame,
    period_cols: Sequence[str],
    member_col: str,
    members: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Member x period grid over the periods present in ``facts``.

    ``facts`` has at most one row per member and period.  Each period's rows
    are folded into a map member -> values (bounded by the member count),
    and the fixed member list is exploded over it, so ``facts`` is read once
    and no cross join is needed.  Members without a row get NULL values.
    Rows whose member is NULL count for the period list only.
    """
    entry = F.when(
        F.col(member_col).isNotNull(),
        F.struct(F.col(member_col), F.struct(*[F.col(c) for c in value_cols])),
    )
    by_period = facts.groupBy(*period_cols).agg(F.map_from_entries(F.collect_list(entry)).alias("__values"))
    grid = explode_members(by_period, members, member_col)
    found = F.try_element_at(F.col("__values"), F.col(member_col))
    return grid.select(
        *period_cols, member_col, *[found[c].alias(c) for c in value_cols]
    )
