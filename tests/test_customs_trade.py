"""Customs, trade and balance jobs against independent SQL and their laws."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import functions as F

from riskloom.plans import customs, trade
from tests.compare import assert_same_rows, plan_sql


def test_reporter_quarters_match_sql(spark, sf001):
    df = trade.reporter_quarter_availability(spark, sf001)
    assert assert_same_rows(df, sf001, plan_sql("quarterly_release_counts.sql")) > 0


def test_labelled_lines_sum_to_monthly_quantities(spark, sf001):
    lines = customs.customs_commodity_lines(spark, sf001)
    assert lines.count() == spark.read.parquet(f"{sf001}/customs_lines.parquet").count()
    sums = (
        lines.where(F.col("commodity").isNotNull())
        .groupBy("commodity", F.col("year").cast("long").alias("year"), F.col("month").cast("long").alias("month"))
        .agg(F.round(F.sum("quantity")).cast("long").alias("q"))
    )
    scored = customs.imports_score(spark, sf001).select(
        "commodity", "year", "month", F.col("current_month_quantity").alias("s")
    )
    joined = sums.join(scored, ["commodity", "year", "month"])
    assert joined.where("q != s").count() == 0


def test_customs_detail_repeats_listed_codes(spark, sf001):
    detail = customs.customs_detail(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/customs_lines.parquet")
    twice = raw.where(F.col("customsitem_8_digits") == "15121929").count()
    assert detail.count() == raw.count() + twice
    assert detail.where(F.col("report_date").isNull()).count() == 0


def test_export_grid_and_clamp(spark, sf001):
    df = trade.export_score(spark, sf001)
    quarters = df.select("quarter_num").distinct().count()
    names = len(trade.export_names())
    assert df.count() == quarters * names
    assert df.where(F.abs("availability_adjusted_score_normalized") > 100).count() == 0
    gaps = df.where(F.col("total_netwgt").isNull())
    assert gaps.where("record_count != 0").count() == 0


def test_world_exports_keeps_every_flow(spark, sf001):
    df = trade.world_exports(spark, sf001)
    flows = spark.read.parquet(f"{sf001}/trade_flows.parquet").count()
    assert df.where(F.col("typecode").isNotNull()).count() >= flows
    assert df.where(F.col("commodity").isNull()).count() == 0


def test_customs_detail_matches_sql(spark, sf001):
    data = resources.files("riskloom.data")
    sql = (
        plan_sql("labelled_declarations.sql")
        .replace("{code_map}", str(data.joinpath("customs_code_commodities.csv")))
        .replace("{country_names}", str(data.joinpath("country_names.csv")))
    )
    assert assert_same_rows(customs.customs_detail(spark, sf001), sf001, sql) > 0


def test_availability_history_matches_sql(spark, sf001):
    df = trade.trade_availability_history(spark, sf001)
    assert assert_same_rows(df, sf001, plan_sql("release_records.sql")) > 0


def test_world_exports_match_sql(spark, sf001):
    df = trade.world_exports(spark, sf001)
    assert assert_same_rows(df, sf001, plan_sql("enriched_trade_flows.sql")) > 0


def test_labelled_lines_match_sql(spark, sf001):
    code_map = resources.files("riskloom.data").joinpath("import_code_commodities.csv")
    sql = plan_sql("declarations_with_score_commodity.sql").replace("{code_map}", str(code_map))
    assert assert_same_rows(customs.customs_commodity_lines(spark, sf001), sf001, sql) > 0
