"""Episodes: stretches of days in which something went on without a break."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import first_of
from riskloom.functions.scoring import severity_rank, status_of_rank
from riskloom.plans import customs, news, prices, shipping, trade
from riskloom.session import configure_session
from riskloom.sources.feeds import feed_path
from riskloom.sources.snapshots import as_table

ALERTS = ("Red Node", "Red")
QUIET_DAYS = 7


def joined_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Periods ``first_day`` to ``last_day`` of equal ``keys`` joined where no free day lies between them.

    The lowest ``severity`` of a joined period's parts is its own.
    """
    series = Window.partitionBy(*keys).orderBy("first_day", "last_day")
    reached = F.max("last_day").over(series.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_day") <= F.date_add(reached, 1), 0).otherwise(1)
    numbered = periods.withColumn("begins", begins).withColumn("episode", F.sum("begins").over(series))
    return numbered.groupBy(*keys, "episode").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.min("severity").alias("severity")
    ).drop("episode")


def with_overlaps(episodes: DataFrame) -> DataFrame:
    """Episodes with ``overlap_count`` and ``overlap_days``, for the other scores' episodes of the same commodity.

    Episodes meet on their days.  A score has one episode a day at most, so a
    day holds no more episodes than there are scores, however busy the
    commodity is.
    """
    episode = F.struct("score_name", "first_day", "last_day", "severity")
    days = episodes.select("commodity", episode.alias("episode"), F.explode(F.sequence("first_day", "last_day")).alias("day"))
    met = days.groupBy("commodity", "day").agg(F.collect_list("episode").alias("met"))
    others = F.filter("met", lambda e: e["score_name"] != F.col("episode.score_name"))
    beside = met.withColumn("episode", F.explode("met")).select("commodity", "episode", others.alias("others"))
    return beside.groupBy("commodity", "episode").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("others")))).cast("long").alias("overlap_count"),
        F.count_if(F.size("others") > 0).alias("overlap_days"),
    ).select("commodity", "episode.*", "overlap_count", "overlap_days")


def alert_periods(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """``commodity, score_name, first_day, last_day, severity`` of every alert of five scores that begins from ``start`` to ``end``."""
    day, week = F.col("as_of"), F.date_trunc("week", "parsed_date").cast("date")
    month = F.make_date("year", "month", F.lit(1))
    quarter = F.make_date("refyear", F.col("quarter") * 3 - 2, F.lit(1))
    scores: list[tuple[str, DataFrame, str, Column, Column]] = [
        ("news", news.news_score_backfill(spark, root, start, end), "commodity", day, day),
        ("shipping", shipping.shipping_score_backfill(spark, root, start, end), "commodity_name", day, day),
        ("price", prices.commodity_price_score(spark, root), "mapped_commodity_name", week, F.date_add(week, 6)),
        ("imports", customs.imports_score(spark, root), "commodity", month, F.last_day(month)),
        ("exports", trade.export_score(spark, root), "mapped_commodity_name", quarter, F.last_day(F.add_months(quarter, 2))),
    ]
    alerts = [
        rows.where(F.col("status_color").isin(*ALERTS)).select(
            F.col(name).alias("commodity"), F.lit(score).alias("score_name"), first.cast("date").alias("first_day"),
            last.cast("date").alias("last_day"), severity_rank(F.col("status_color")).alias("severity"),
        )
        for score, rows, name, first, last in scores
    ]
    found = reduce(DataFrame.unionByName, alerts)
    return found.where(F.col("commodity").isNotNull() & F.col("first_day").between(F.lit(start), F.lit(end)))


def alert_episodes(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """One history of alert episodes per commodity and score, with those that other scores had at the same time."""
    configure_session(spark)
    episodes = joined_periods(alert_periods(spark, root, start, end).distinct(), ["commodity", "score_name"])
    return as_table(
        with_overlaps(episodes).select(
            "commodity", "score_name", "first_day", "last_day", status_of_rank(F.col("severity")).alias("worst_status"),
            "overlap_count", "overlap_days",
        ),
        "alert_episodes",
    )


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """``location, location_country_name, day, conflict, kind`` of the dated news events; rows equal in all columns are one event."""
    events = spark.read.parquet(feed_path(root, "event_records"))
    day = F.when(F.col("date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), first_of("date", "yyyy-M-d"))
    once = events.select(
        "location", "location_country_name", day.alias("day"), (F.lower("category") == "conflict").alias("conflict"),
        F.col("action_cameo_code_level_0_name").alias("kind"), F.sha2(F.to_json(F.struct(*events.columns)), 256).alias("event"),
    )
    return once.where(F.col("day").isNotNull()).distinct().drop("event")


def event_episodes(spark: SparkSession, root: str, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Chains of news events at one place, each at most ``quiet_days`` after the one before.

    A place is a pair of location and country name, NULL included.  Events are
    counted per day before the days are joined, so a place with many events is
    as quick as any other.
    """
    configure_session(spark)
    place = ["location", "location_country_name"]
    days = distinct_events(spark, root).groupBy(*place, "day").agg(
        F.count("*").alias("events"), F.count_if("conflict").alias("conflicts"), F.collect_set("kind").alias("kinds")
    )
    # A session ends when its gap has passed, so half a day more keeps days exactly quiet_days apart together.
    chain = F.session_window("day", f"{24 * quiet_days + 12} hours")
    episodes = days.groupBy(*place, chain).agg(
        F.min("day").cast("date").alias("first_day"), F.max("day").cast("date").alias("last_day"),
        F.sum("events").alias("event_count"), F.sum("conflicts").alias("conflict_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("kinds")))).cast("long").alias("kind_count"),
    )
    return as_table(episodes.drop("session_window"), "event_episodes")
