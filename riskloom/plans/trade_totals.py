"""Exports added up at every level of the goods code and for months, quarters and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import configure_session
from riskloom.sources.feeds import read_feed
from riskloom.sources.snapshots import as_table

CODE_LEVELS = (0, 2, 4, 6)
PERIODS = ("month", "quarter", "year")


def export_totals(flows: DataFrame) -> DataFrame:
    """Weight, value and number of reporters per partner, goods code and period, with the share of the code above.

    Flows are first added up per reporter, code and month, then over all
    levels and periods at once by grouping sets.  Reporters stay apart until
    the last step, which counts them without a list of them.
    """
    text = F.col("cmdcode").cast("string")
    facts = flows.where(F.col("flowcode") == "X").select(
        "partnercode", "reportercode", "netwgt", "primaryvalue",
        F.when(F.length(text) < 6, F.lpad(text, 6, "0")).otherwise(text).alias("code"),
        F.make_date("refyear", "refmonth", F.lit(1)).alias("month"),
    )
    sums = F.sum("netwgt").alias("netwgt"), F.sum("primaryvalue").alias("primaryvalue")
    monthly = facts.groupBy("partnercode", "reportercode", "code", "month").agg(*sums).select(
        "partnercode", "reportercode", "netwgt", "primaryvalue",
        *(F.left("code", F.lit(level)).alias(f"code{level}") for level in CODE_LEVELS),
        *(F.trunc("month", period).alias(period) for period in PERIODS),
    )
    codes, who = [f"code{level}" for level in CODE_LEVELS], ["partnercode", "reportercode"]
    sets = [[*who, code, period] for code in codes for period in PERIODS]
    grouped = monthly.groupingSets(sets, *who, *codes, *PERIODS).agg(
        *sums, *(F.grouping(name).alias(f"no_{name}") for name in (*codes, *PERIODS))
    )

    def used(names: dict) -> list:
        return [(F.col(f"no_{name}") == 0, value) for name, value in names.items()]

    def chosen(names: dict):
        return F.coalesce(*(F.when(condition, value) for condition, value in used(names)))

    per_reporter = grouped.select(
        *who, "netwgt", "primaryvalue",
        chosen({f"code{level}": F.lit(level) for level in CODE_LEVELS}).cast("long").alias("code_level"),
        chosen({code: F.col(code) for code in codes}).alias("code"),
        chosen({period: F.lit(period) for period in PERIODS}).alias("period_type"),
        chosen({period: F.col(period) for period in PERIODS}).alias("period_start"),
    )
    keys = ["partnercode", "code_level", "code", "period_type", "period_start"]
    totals = per_reporter.groupBy(*keys).agg(*sums, F.count("reportercode").alias("reporter_count"))
    # The codes under one code make up its value; the whole has no code above.
    parent = F.when(F.col("code_level") > 0, F.left("code", (F.col("code_level") - 2).cast("int")))
    above = F.sum("primaryvalue").over(Window.partitionBy("partnercode", "code_level", "period_type", "period_start", parent))
    share = F.when(F.col("code_level") == 0, F.lit(1.0)).otherwise(F.try_divide("primaryvalue", above))
    return totals.withColumn("value_share", share).select(*keys, "netwgt", "primaryvalue", "reporter_count", "value_share")


def trade_totals(spark: SparkSession, root: str) -> DataFrame:
    """:func:`export_totals` of the trade flows, as the table ``trade_totals``."""
    configure_session(spark)
    return as_table(export_totals(read_feed(spark, root, "trade_flows")), "trade_totals")
