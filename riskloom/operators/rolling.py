"""Window sums for every day of a date range in one pass.

A day-by-day history of a windowed score ("stories in the 30 days before
D", for each D of a year) is computed without one job per day and without
joining every fact to every day.  Facts are first reduced to one row per
key and date.  For each key and each day D, a *probe* row is placed at
``D - offset`` for every window edge; a running sum ordered by date, with
probes sorted before facts of the same date, then reads off at each probe
the sum of the facts strictly before that edge.  Windows follow by
subtraction: ``[D-30, +inf)`` is total minus the sum before ``D-30``.

Each key's partition holds at most (distinct dates + days x edges) rows,
whatever the number of raw facts, so a key carrying a large share of the
data does not make one oversized task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sums_before_edges(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    values: Sequence[str],
    start: dt.date,
    end: dt.date,
    offsets: dict[str, int],
) -> DataFrame:
    """Per key and day ``as_of`` in [start, end]: totals and sums before edges.

    ``daily`` has one row per key and date (NULL dates are ignored) with
    numeric ``values``; it is read once, the probe rows riding on each key's
    earliest row.  For every ``edge -> offset`` the result holds
    ``<value>_before_<edge>`` = sum of ``value`` over dates < as_of - offset,
    plus ``<value>_total``.  Every key present in ``daily`` gets a row for
    every day.
    """
    facts = daily.where(F.col(date_col).isNotNull()).select(
        *keys, F.col(date_col).cast("date").alias("__d"), *values
    )
    types = {v: facts.schema[v].dataType for v in values}
    fact_row = F.struct(
        F.lit(None).cast("date").alias("as_of"),
        F.lit(None).cast("string").alias("edge"),
        F.col("__d").alias("__d"),
        *[F.col(v).cast(types[v]).alias(v) for v in values],
        F.lit(1).alias("__kind"),
    )

    def probes_of(day):
        return F.array(
            *[
                F.struct(
                    day.alias("as_of"),
                    F.lit(name).alias("edge"),
                    F.date_sub(day, off).alias("__d"),
                    *[F.lit(0).cast(types[v]).alias(v) for v in values],
                    F.lit(0).alias("__kind"),
                )
                for name, off in offsets.items()
            ]
        )

    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    probe_rows = F.flatten(F.transform(days, probes_of))
    # The earliest fact of each key also carries that key's probe rows, so
    # facts and probes come out of one pass over ``daily``.
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("__d")) == 1
    marked = facts.withColumn("__first", first)
    rows = marked.select(
        *keys,
        F.explode(
            F.when(F.col("__first"), F.concat(F.array(fact_row), probe_rows)).otherwise(F.array(fact_row))
        ).alias("__r"),
    ).select(*keys, "__r.*")
    running = Window.partitionBy(*keys).orderBy("__d", "__kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*keys)
    measured = rows.select(
        *keys,
        "as_of",
        "edge",
        "__kind",
        *[F.sum(v).over(running).alias(f"__cum_{v}") for v in values],
        *[F.sum(v).over(whole).alias(f"{v}_total") for v in values],
    ).where(F.col("__kind") == 0)
    aggs = [F.first(f"{v}_total").alias(f"{v}_total") for v in values]
    for name in offsets:
        for v in values:
            aggs.append(F.max(F.when(F.col("edge") == name, F.col(f"__cum_{v}"))).alias(f"{v}_before_{name}"))
    return measured.groupBy(*keys, "as_of").agg(*aggs)
