"""Typed ingest of positional CSV files (uploaded samples and spreadsheets).

A CSV arrives as positional text columns.  ``read_typed_csv`` reads it with a
header row, comma delimiter and double-quote qualifier, then renames each
position, casts it (values that do not fit become NULL rather than failing
the load) and records display names and geographic roles in column metadata.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class CsvColumn:
    """One positional column: snake_case name, display name, type and role.

    ``kind`` is ``string``, ``long``, ``money`` (fixed or floating decimal,
    chosen per load) or ``timestamp``; ``layout`` is the Spark datetime
    pattern of a timestamp column.
    """

    name: str
    display: str
    kind: str = "string"
    layout: str | None = None
    role: str | None = None


def _typed(c: Column, col: CsvColumn, money: T.DataType) -> Column:
    if col.kind == "long":
        return c.try_cast("long")
    if col.kind == "money":
        return c.try_cast(money)
    if col.kind == "timestamp":
        return F.try_to_timestamp(c, F.lit(col.layout))
    return c


def read_typed_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[CsvColumn],
    money: T.DataType = T.DecimalType(18, 4),
) -> DataFrame:
    """Read the CSV at ``path`` by position and apply ``columns``."""
    raw_schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(columns))])
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("sep", ",")
        .option("mode", "PERMISSIVE")
        .schema(raw_schema)
        .csv(path)
    )
    return typed_frame(raw, columns, money)


def typed_frame(
    raw: DataFrame, columns: Sequence[CsvColumn], money: T.DataType = T.DecimalType(18, 4)
) -> DataFrame:
    """Type a frame of positional text columns according to ``columns``."""
    out = raw.select(
        *[_typed(raw[raw.columns[i]], col, money).alias(col.name) for i, col in enumerate(columns)]
    )
    for col in columns:
        meta = {"display_name": col.display}
        if col.role:
            meta["geographic_role"] = col.role
        out = out.withMetadata(col.name, meta)
    return out
