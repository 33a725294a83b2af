"""How far prices usually move in a day, and when a market moved to a new level."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.plans.prices import price_date, weekly_bars
from riskloom.session import configure_session
from riskloom.sources.feeds import read_feed
from riskloom.sources.snapshots import as_table

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# Keeps ranks right to about 0.0007; months with fewer moves are kept exactly.
SKETCH_SIZE = 8_000
# What a new regime must save in squared differences of logarithms.
REGIME_COST = 0.05


def daily_moves(prices: DataFrame) -> DataFrame:
    """``commodity, day, move``: percent change of each series' price against its previous day with one."""
    days = (
        prices.select("symbol", F.lower("commodity").alias("commodity"), price_date("date").cast("date").alias("day"), "close")
        .where(F.col("day").isNotNull() & F.col("close").isNotNull())
        .groupBy("symbol", "commodity", "day").agg(F.max("close").alias("price"))
    )
    before = F.lag("price").over(Window.partitionBy("symbol", "commodity").orderBy("day"))
    move = F.try_divide(F.lit(100.0) * (F.col("price") - F.col("before")), F.col("before"))
    return days.withColumn("before", before).select("commodity", "day", move.alias("move")).where(F.col("move").isNotNull())


def move_summaries(prices: DataFrame) -> DataFrame:
    """``commodity, month, move_count, moves``: a mergeable summary of each month's moves."""
    moves = daily_moves(prices).withColumn("month", F.trunc("day", "month"))
    return moves.groupBy("commodity", "month").agg(
        F.count("*").alias("move_count"), F.kll_sketch_agg_double("move", SKETCH_SIZE).alias("moves")
    )


def ranges_from(summaries: DataFrame, span: str) -> DataFrame:
    """Quantiles of the moves of each ``month`` or ``year``, from stored summaries alone."""
    spans = summaries.groupBy("commodity", F.lit(span).alias("span_type"), F.trunc("month", span).alias("span_start")).agg(
        F.sum("move_count").alias("move_count"), F.kll_merge_agg_double("moves", SKETCH_SIZE).alias("moves")
    )
    quantiles = [F.kll_sketch_get_quantile_double("moves", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return spans.select("commodity", "span_type", "span_start", "move_count", *quantiles)


def price_move_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Usual and extreme daily moves per commodity, by month and by year.

    The months' summaries are stored as the table ``price_move_summaries``.
    Any longer span can be made from them without reading old prices.
    """
    configure_session(spark)
    summaries = as_table(move_summaries(read_feed(spark, root, "price_history")), "price_move_summaries")
    return ranges_from(summaries, "month").unionByName(ranges_from(summaries, "year"))


def steady_runs(values: Sequence[float], cost: float = REGIME_COST) -> list[int]:
    """Starts of the runs that cut ``values`` at the least total cost.

    A run costs ``cost`` plus the sum of squared differences from its mean.
    Among cuts of equal cost one of the fewest runs is taken.
    """
    x = np.asarray(values, float)
    x = x - x.mean()
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    best, runs, start = np.zeros(len(x) + 1), np.zeros(len(x) + 1, int), np.zeros(len(x) + 1, int)
    for end in range(1, len(x) + 1):
        first = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - first)
        totals = best[:end] + cost + np.maximum(spread, 0)
        equal = np.flatnonzero(totals <= totals.min() + 1e-12)
        start[end] = equal[np.argmin(runs[equal])]
        best[end], runs[end] = totals[start[end]], runs[start[end]] + 1
    cuts, end = [], len(x)
    while end:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def series_regimes(bars: pd.DataFrame) -> pd.DataFrame:
    """The regimes of one series of ``symbol, commodity, week, close``."""
    bars = bars.sort_values("week", ignore_index=True)
    logs = np.log(bars["close"].to_numpy())
    starts = steady_runs(logs)
    ends = [*starts[1:], len(logs)]
    levels = np.exp([logs[a:b].mean() for a, b in zip(starts, ends)])
    return pd.DataFrame({
        "symbol": bars["symbol"].iloc[0], "commodity": bars["commodity"].iloc[0],
        "regime_number": range(1, len(starts) + 1),
        "first_week": bars["week"].iloc[starts].to_numpy(), "last_week": bars["week"].iloc[[e - 1 for e in ends]].to_numpy(),
        "bar_count": np.subtract(ends, starts), "level": levels,
        "percent_change": [None, *(100 * (levels[1:] / levels[:-1] - 1))],
    })


def price_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Every weekly price series cut into periods of steady level.

    A series has one bar a week, so a task holds as many values as there are
    weeks, whatever number of prices the series has.
    """
    configure_session(spark)
    bars = weekly_bars(read_feed(spark, root, "price_history"))
    weeks = bars.where((F.col("close") > 0) & F.col("parsed_date").isNotNull()).select(
        "symbol", "commodity", F.date_trunc("week", "parsed_date").cast("date").alias("week"), "close"
    )
    regimes = weeks.groupBy("symbol", "commodity").applyInPandas(
        series_regimes,
        "symbol string, commodity string, regime_number long, first_week date, last_week date, bar_count long,"
        " level double, percent_change double",
    )
    return as_table(regimes, "price_regimes")
