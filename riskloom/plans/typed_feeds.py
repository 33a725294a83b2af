"""Raw feeds loaded once into tables with a typed month, for jobs that read a few months only.

Each load is a new run folder split by month.  The view ``typed_<feed>`` shows
the dated rows of the latest load and ``undated_<feed>`` those whose date is
missing or unreadable, with their raw values; both switch when a load is done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import first_of
from riskloom.plans.prices import price_date
from riskloom.session import configure_session, shared_folder
from riskloom.sources.feeds import read_feed
from riskloom.sources.snapshots import write_snapshot


def _year_month(year: str, month: str) -> Column:
    return first_of(F.concat(F.col(year).cast("string"), F.lit("-"), F.col(month).cast("string")), "yyyy-M")


def feed_days() -> dict[str, Column]:
    """The day of a row of each feed, NULL where its date cannot be read; months count as their first day."""
    return {
        "price_history": price_date("date"),
        "news_archive": first_of("date", "d/M/yyyy"),
        "news_tagged": first_of("date", "d/M/yyyy HH:mm:ss", "d/M/yyyy"),
        "mining_news": first_of("pub_date", "d/M/yyyy"),
        "freight_indices": first_of("date", "d/M/yyyy"),
        "tanker_rates": first_of("date", "d/M/yyyy"),
        "customs_lines": _year_month("year", "month"),
        "trade_flows": first_of(F.col("refperiodid").cast("string"), "yyyyMMdd"),
        "trade_availability": first_of("period", "yyyyMM"),
        "crop_balances": _year_month("calendar_year", "month"),
        "oil_balances": first_of("date", "d/M/yyyy"),
    }


def load_feed(raw: DataFrame, day: Column, path: str, name: str) -> DataFrame:
    """Write ``raw`` as the latest load of feed ``name`` under ``path`` and return it as written.

    The month is the column ``feed_month``, as feeds have columns named month.
    Rebalancing gives each month files of a fitting size, however many rows it has.
    """
    spark = raw.sparkSession
    dated = raw.withColumn("feed_day", day.cast("date")).withColumn("feed_month", F.trunc("feed_day", "month"))
    run = write_snapshot(dated.hint("rebalance", "feed_month"), path, "feed_month")
    written = spark.read.schema(dated.schema).parquet(run)
    columns = ", ".join(f"CAST(`{field.name}` AS {field.dataType.simpleString()})" for field in dated.schema)
    empty = ", ".join(f"NULL AS `{field.name}`" for field in dated.schema)
    source = f"parquet.`{run}`" if not written.isEmpty() else f"(SELECT {empty} WHERE false)"
    for view, kept in ((f"typed_{name}", "IS NOT NULL"), (f"undated_{name}", "IS NULL")):
        names = ", ".join(f"`{column}`" for column in dated.columns)
        spark.sql(f"CREATE OR REPLACE VIEW `{view}` ({names}) AS SELECT {columns} FROM {source} WHERE feed_month {kept}")
    return written


def typed_feeds(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load all feeds that the scores read, and report the rows per feed and month.

    The NULL month counts the undated rows, so a feed's counts add up to its rows.
    """
    configure_session(spark)
    out = (out_root or f"{shared_folder(spark)}/riskloom_feeds").rstrip("/")
    report = None
    for name, day in feed_days().items():
        written = load_feed(read_feed(spark, root, name), day, f"{out}/{name}", name)
        months = written.groupBy(F.col("feed_month").alias("month")).agg(F.count("*").alias("row_count"))
        months = months.select(F.lit(name).alias("feed"), "month", "row_count")
        report = months if report is None else report.unionByName(months)
    return report
