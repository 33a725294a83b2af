"""Small fixed dimensions (code maps, universes, weights) as DataFrames.

These tables are parameters of the jobs, not data: their size is known when
the job is built, so broadcasting them is safe.  ``small_dimension`` checks
that bound before handing Spark a broadcast hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A fixed dimension above this many rows is joined without a broadcast hint
# and left to the optimizer's size estimates.
MAX_BROADCAST_ROWS = 100_000
# Largest estimated size (bytes) of a data-derived side that gets a hint.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def small_dimension(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """A DataFrame over ``rows`` with schema ``ddl``, broadcast when small."""
    df = spark.createDataFrame(list(rows), ddl)
    return F.broadcast(df) if len(rows) <= MAX_BROADCAST_ROWS else df


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is within ``max_bytes``.

    Above the bound the join is left to the optimizer (sort-merge, or a
    broadcast adaptive execution chooses from measured sizes).
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def read_resource_csv(name: str) -> list[tuple[str, ...]]:
    """Rows of a CSV table shipped in ``riskloom/data`` (header skipped)."""
    import csv
    from importlib import resources

    with resources.files("riskloom.data").joinpath(name).open(encoding="utf-8") as fh:
        reader = csv.reader(fh)
        next(reader)
        return [tuple(r) for r in reader]
