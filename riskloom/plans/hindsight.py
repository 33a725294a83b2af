"""How well alerts and forecasts held up against the prices that followed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import first_of
from riskloom.operators.tables import broadcast_if_small
from riskloom.plans.news import news_score_backfill
from riskloom.plans.prices import price_date
from riskloom.session import configure_session
from riskloom.sources.feeds import read_feed

HORIZONS = ("forecast1", "forecast2", "forecast3", "forecast4")


def price_changes(prices: DataFrame, start: dt.date, end: dt.date, days: int) -> DataFrame:
    """``symbol, commodity, as_of, change``: percent price change over the ``days`` after each day of a range.

    ``prices`` has one ``close`` per symbol, commodity and ``day``.  A close
    holds until the next one, so each series becomes one row a day from its
    first close on, and the later price is the row ``days`` further down.
    """
    by_day = Window.partitionBy("symbol", "commodity").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(end + dt.timedelta(days)))
    held = prices.select(
        "symbol", "commodity", "close",
        F.greatest("day", F.lit(start)).alias("first"), F.least(until, F.lit(end + dt.timedelta(days))).alias("last"),
    ).where("first <= last")
    daily = held.select("symbol", "commodity", "close", F.explode(F.sequence("first", "last")).alias("day"))
    later = daily.withColumn("later", F.lead("close", days).over(by_day))
    return later.where((F.col("day") <= F.lit(end)) & (F.col("close") != 0)).select(
        "symbol", "commodity", F.col("day").alias("as_of"),
        ((F.col("later") - F.col("close")) * 100 / F.col("close")).alias("change"),
    )


def alert_backtest(
    spark: SparkSession, root: str, start=dt.date(2025, 1, 1), end=dt.date(2025, 12, 3), days: int = 28
) -> DataFrame:
    """The price change in the ``days`` after each daily news status, per status.

    A commodity's change is the mean over the price series that the crosswalk
    links to its news.  Days without a linked price are left out.
    ``rising_share`` is the share of the remaining days after which prices rose.
    """
    configure_session(spark)
    links = (
        read_feed(spark, root, "commodity_crosswalk")
        .select(F.col("te_news_commodity").alias("news_name"), F.lower("te_commodity_history").alias("price_name"))
        .dropna().distinct()
    )
    links = broadcast_if_small(links)
    prices = (
        read_feed(spark, root, "price_history")
        .select("symbol", "commodity", price_date("date").cast("date").alias("day"), "close").dropna(subset=["day", "close"])
        .join(links, F.lower("commodity") == F.col("price_name"), "left_semi")
        .groupBy("symbol", "commodity", "day").agg(F.max("close").alias("close"))
    )
    moves = (
        price_changes(prices, start, end, days)
        .join(links, F.lower("commodity") == F.col("price_name"))
        .groupBy("news_name", "as_of").agg(F.avg("change").alias("change"))
    )
    signals = news_score_backfill(spark, root, start, end).select(
        F.col("commodity").alias("news_name"), F.col("as_of").cast("date").alias("as_of"), "status_color"
    )
    return signals.join(moves, ["news_name", "as_of"]).groupBy("status_color").agg(
        F.count("*").alias("signal_count"),
        F.avg("change").alias("mean_change"),
        F.avg((F.col("change") > 0).cast("double")).alias("rising_share"),
    )


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Mean and mean absolute percent error of past price forecasts, per commodity and horizon.

    A forecast is held against the symbol's first quote on or after its target
    day.  Quotes published twice count once; forecasts for the quote's own day
    or earlier, and those without a later quote, are left out.
    """
    configure_session(spark)
    quotes = (
        read_feed(spark, root, "price_forecasts").where(F.col("feed") == "commodity").distinct()
        .withColumn("day", first_of("date", "d/M/yyyy").cast("date")).where("day IS NOT NULL")
    )
    horizons = F.array(
        *[
            F.struct(
                F.lit(name).alias("forecast_type"), F.col(name).alias("value"),
                first_of(name.replace("forecast", "forecastdate"), "d/M/yyyy").cast("date").alias("target"),
            )
            for name in HORIZONS
        ]
    )
    forecasts = quotes.select("symbol", F.col("name").alias("Commodity"), "day", F.inline(horizons)).where(
        "value IS NOT NULL AND target > day"
    )
    # One row per symbol and day that was quoted or forecast; going back in
    # time, the latest quote seen is the first on or after each day.
    days = quotes.select("symbol", "day", "last").unionByName(
        forecasts.select("symbol", F.col("target").alias("day"), F.lit(None).cast("double").alias("last"))
    ).groupBy("symbol", "day").agg(F.max("last").alias("last"))
    back = Window.partitionBy("symbol").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outcomes = days.select("symbol", F.col("day").alias("target"), F.last("last", ignorenulls=True).over(back).alias("outcome"))
    error = (F.col("value") - F.col("outcome")) * 100 / F.abs("outcome")
    return (
        forecasts.join(outcomes.where("outcome != 0"), ["symbol", "target"])
        .withColumn("error", error)
        .groupBy("Commodity", "forecast_type")
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg("error").alias("mean_error"),
            F.avg(F.abs("error")).alias("mean_absolute_error"),
        )
    )
