"""Publishing the curated tables as snapshots, and the day-by-day histories.

Each is a catalog table that a rerun replaces once its new rows are written,
so a restarted run converges on the same rows without deleting anything.  Tables
whose job parses dates strictly fail before writing anything when a feed
holds a bad date; run :func:`riskloom.plans.overview.strict_date_violations`
first to see why.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import balances, customs, news, prices, shipping, trade
from riskloom.session import configure_session, shared_folder
from riskloom.sources.snapshots import publish_days, publish_snapshot

DATASETS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "price_date_quarantine": prices.price_date_quarantine,
    "digital_history": prices.digital_history,
    "price_history_mapped": prices.price_history_mapped,
    "news_display_names": news.news_display_names,
    "news_feed": news.news_feed,
    "mining_news_history": news.mining_news_history,
    "shipping_history": shipping.shipping_history,
    "freight_momentum": shipping.freight_momentum,
    "customs_commodity_lines": customs.customs_commodity_lines,
    "customs_detail": customs.customs_detail,
    "reporter_quarter_availability": trade.reporter_quarter_availability,
    "trade_availability_history": trade.trade_availability_history,
    "world_exports": trade.world_exports,
    "oil_supply_balance": balances.oil_supply_balance,
    "crop_balance_changes": balances.crop_balance_changes,
    "oil_balance_changes": balances.oil_balance_changes,
    "supply_detail": balances.supply_detail,
    "crop_balance_table": balances.crop_balance_table,
    "commodity_crosswalk_table": balances.commodity_crosswalk_table,
}

HISTORIES = {
    "news_score_history": news.news_score_backfill,
    "digital_news_score_history": news.digital_news_score_backfill,
    "shipping_score_history": shipping.shipping_score_backfill,
}


def publish_datasets(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    names: Iterable[str] | None = None,
) -> dict[str, int]:
    """Write the named curated tables (all by default); return their row counts."""
    configure_session(spark)
    out = (out_root or f"{shared_folder(spark)}/riskloom_tables").rstrip("/")
    counts = {}
    for name in names or DATASETS:
        path = publish_snapshot(DATASETS[name](spark, root), f"{out}/{name}")
        counts[name] = spark.read.parquet(path).count()
    return counts


def publish_histories(
    spark: SparkSession, root: str, start, end, out_root: str | None = None
) -> dict[str, str]:
    """Write the three score histories for [start, end] into their tables.

    Days already written outside the range are kept; days inside it are replaced.
    """
    configure_session(spark)
    out = (out_root or f"{shared_folder(spark)}/riskloom_histories").rstrip("/")
    return {
        name: publish_days(job(spark, root, start, end), f"{out}/{name}", "as_of")
        for name, job in HISTORIES.items()
    }
