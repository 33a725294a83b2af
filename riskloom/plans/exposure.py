"""What the monitor's imports hang on, and which names its joins lose."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.plans.balances import crop_balance_changes, oil_balance_changes
from riskloom.plans.customs import customs_detail
from riskloom.plans.episodes import distinct_events
from riskloom.plans.news import story_flags
from riskloom.session import configure_session
from riskloom.sources.feeds import read_feed
from riskloom.sources.snapshots import as_table

UNKNOWN = "Unknown"


def exposures(imports: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Concentration and conflict exposure of ``imports`` per commodity and month.

    ``imports`` has ``commodity, month, country, quantity``; ``conflicts`` has
    ``month, country, events``.  Declarations are added up per origin first.
    Origins that come out at 0 or less, through corrections, are left out.
    """
    origin = F.when(F.coalesce("country", F.lit("")) == "", UNKNOWN).otherwise(F.col("country"))
    origins = (
        imports.where(F.col("commodity").isNotNull()).groupBy("commodity", "month", origin.alias("country"))
        .agg(F.sum("quantity").alias("quantity")).where("quantity > 0")
    )
    total = F.sum("quantity").over(Window.partitionBy("commodity", "month"))
    shares = origins.withColumn("share", F.col("quantity") / total)
    struck = shares.join(conflicts.where(F.col("country") != UNKNOWN), ["month", "country"], "left")
    top = F.min(F.struct((-F.col("share")).alias("rank"), "country"))
    return struck.groupBy("commodity", "month").agg(
        F.sum("quantity").alias("quantity"), F.count("*").alias("origin_count"),
        F.sum(F.col("share") * F.col("share")).alias("concentration"), top["country"].alias("top_country"),
        F.max("share").alias("top_share"), F.sum(F.col("share") * F.coalesce("events", F.lit(0))).alias("event_exposure"),
    )


def import_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How concentrated each commodity's countries of origin are, and how strongly conflicts struck them."""
    configure_session(spark)
    imports = customs_detail(spark, root).select("commodity", F.col("report_date").cast("date").alias("month"), "country", "quantity")
    conflicts = distinct_events(spark, root).where("conflict").groupBy(
        F.trunc("day", "month").alias("month"), F.col("location_country_name").alias("country")
    ).agg(F.count("*").alias("events"))
    return as_table(exposures(imports, conflicts), "import_exposure")


def plain_name(name: str) -> Column:
    """A name without what feeds write differently: letter case, hyphens and outer blanks."""
    return F.trim(F.replace(F.lower(name), F.lit("-"), F.lit(" ")))


def unmatched_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """``feed_name, row_count, suggestion`` of the ``feed_name`` values that equal no ``name`` of ``known``.

    The suggestion is the first known name that differs only in ways feeds do.
    """
    counts = names.where(F.col("feed_name").isNotNull()).groupBy("feed_name").agg(F.count("*").alias("row_count"))
    meant = known.groupBy(plain_name("name").alias("plain")).agg(F.min("name").alias("suggestion"))
    lost = counts.join(known, counts["feed_name"] == known["name"], "left_anti")
    return lost.withColumn("plain", plain_name("feed_name")).join(meant, "plain", "left").select("feed_name", "row_count", "suggestion")


def crosswalk_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Feed names that the exact joins to the commodity crosswalk lose, with the rows lost and the name probably meant."""
    configure_session(spark)
    crosswalk = read_feed(spark, root, "commodity_crosswalk")
    balances = crop_balance_changes(spark, root).select("commodity").unionByName(oil_balance_changes(spark, root).select("commodity"))
    joins = {
        "news": (story_flags(spark, root), "te_news_commodity"),
        "price": (read_feed(spark, root, "price_history"), "te_commodity_history"),
        "supply": (balances, "usda_psd_commodity"),
    }
    gaps = []
    for join_name, (rows, column) in joins.items():
        known = crosswalk.select(F.col(column).alias("name")).where("name IS NOT NULL").distinct()
        lost = unmatched_names(rows.select(F.col("commodity").alias("feed_name")), known)
        gaps.append(lost.select(F.lit(join_name).alias("join_name"), "feed_name", "row_count", "suggestion"))
    return reduce(DataFrame.unionByName, gaps)
