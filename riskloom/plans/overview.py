"""Cross-score jobs: the risk overview, the snapshot refresh and date pre-flight.

``refresh_scores`` is the scheduled entry point: it computes the eight
scores for one ``as_of`` and writes each as a snapshot that replaces the
previous one, so a rerun (or a restart after a failure) converges on the
same files without duplicated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import first_of
from riskloom.functions.scoring import severity_rank, status_of_rank
from riskloom.plans import balances, customs, news, prices, shipping, trade
from riskloom.session import configure_session, shared_folder
from riskloom.sources.feeds import read_feed
from riskloom.sources.snapshots import publish_snapshot

DEFAULT_AS_OF = dt.date(2025, 12, 31)
SNAPSHOT_FOLDER = "riskloom_snapshots"


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def score_jobs(spark: SparkSession, root: str, as_of) -> dict[str, DataFrame]:
    """The eight score DataFrames for one ``as_of``, keyed by table name."""
    return {
        "commodity_price_score": prices.commodity_price_score(spark, root),
        "digital_commodity_score": prices.digital_commodity_score(spark, root),
        "news_score": news.news_score(spark, root, as_of),
        "digital_news_score": news.digital_news_score(spark, root, as_of),
        "shipping_score": shipping.shipping_score(spark, root, as_of),
        "imports_score": customs.imports_score(spark, root),
        "export_score": trade.export_score(spark, root),
        "supply_score": balances.supply_score(spark, root),
    }


def snapshot_root(spark: SparkSession, as_of) -> str:
    """Folder of the snapshots of one ``as_of`` under the shared folder."""
    return f"{shared_folder(spark)}/{SNAPSHOT_FOLDER}/as_of={_as_date(as_of).isoformat()}"


def refresh_scores(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_root: str | None = None
) -> DataFrame:
    """Compute and write all eight score snapshots; return their row counts.

    Each score is a table of its own name that is switched to the new rows
    once they are written, so running again replaces it, and a run stopped
    part way and started again ends with exactly the rows of one
    uninterrupted run; nothing is deleted.  Row counts are read back from
    the written files.  The report of dates that strict jobs cannot parse is
    written before the first score, and the risk overview after the last.
    """
    configure_session(spark)
    as_of = _as_date(as_of)
    out = (out_root or snapshot_root(spark, as_of)).rstrip("/")
    publish_snapshot(strict_date_violations(spark, root), f"{out}/strict_date_violations")
    written = {
        name: spark.read.parquet(publish_snapshot(df, f"{out}/{name}"))
        for name, df in score_jobs(spark, root, as_of).items()
    }
    counts = [(name, df.count()) for name, df in written.items()]
    publish_snapshot(risk_overview(spark, root, as_of, scores=written), f"{out}/risk_overview")
    return spark.createDataFrame(counts, "score_name string, row_count long")


def risk_overview(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, scores: dict[str, DataFrame] | None = None
) -> DataFrame:
    """One row per commodity with the latest status of each score and the worst.

    Severity runs Red Node, Red, Yellow, Green.  Each score contributes its
    latest rows only (latest week, month, quarter or report); NULL statuses
    are ignored.  All scores are reduced to (name, source, severity) rows
    and pivoted in one aggregation.  ``scores`` are the tables of
    :func:`score_jobs`, where they are written already; otherwise they are
    computed.
    """
    configure_session(spark)
    as_of = _as_date(as_of)
    jobs = scores or score_jobs(spark, root, as_of)
    export = jobs["export_score"]
    export = export.withColumn("__latest", F.max("quarter_num").over(Window.partitionBy("mapped_commodity_name")))
    parts = [
        ("price_status", jobs["commodity_price_score"], "mapped_commodity_name", F.col("latest_week_rank") == 1),
        ("news_status", jobs["news_score"], "commodity", F.lit(True)),
        ("shipping_status", jobs["shipping_score"], "commodity_name", F.lit(True)),
        ("imports_status", jobs["imports_score"], "commodity", F.col("month_number") == 1),
        ("exports_status", export, "mapped_commodity_name", F.col("quarter_num") == F.col("__latest")),
        ("supply_status", jobs["supply_score"], "mapped_commodity_name", F.col("month_num") == 1),
    ]
    long = None
    for source, df, name_col, keep in parts:
        rows = df.select(
            F.col(name_col).alias("commodity"),
            F.lit(source).alias("source"),
            F.when(F.coalesce(keep, F.lit(False)), severity_rank(F.col("status_color"))).alias("rank"),
        ).where(F.col("commodity").isNotNull())
        long = rows if long is None else long.unionByName(rows)
    sources = [p[0] for p in parts]
    pivot = long.groupBy("commodity").agg(
        *[F.min(F.when(F.col("source") == s, F.col("rank"))).alias(s) for s in sources],
        F.min("rank").alias("worst_status"),
    )
    return pivot.select(
        "commodity",
        *[status_of_rank(F.col(s)).alias(s) for s in sources],
        status_of_rank(F.col("worst_status")).alias("worst_status"),
    )


# Columns a strictly parsing job reads, with the layout it accepts.
STRICT_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("price_history", "date", "d/M/yyyy"),
    ("news_archive", "date", "d/M/yyyy"),
    ("mining_news", "pub_date", "d/M/yyyy"),
    ("freight_indices", "date", "d/M/yyyy"),
    ("tanker_rates", "date", "d/M/yyyy"),
    ("trade_availability", "period", "yyyyMM"),
)


def strict_date_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every raw date value that would make a strictly parsing job fail.

    Run before the snapshot jobs: an empty result means none of them can
    fail on its dates.  NULLs are never violations.
    """
    configure_session(spark)
    found = None
    for table, column, layout in STRICT_COLUMNS:
        raw = read_feed(spark, root, table).select(F.col(column).alias("raw_value"))
        bad = raw.where(F.col("raw_value").isNotNull() & first_of("raw_value", layout).isNull())
        counted = bad.groupBy("raw_value").agg(F.count("*").alias("row_count")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "row_count"
        )
        found = counted if found is None else found.unionByName(counted)
    return found
