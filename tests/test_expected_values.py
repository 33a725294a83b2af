"""Scores and tables on a few invented rows, with results worked out by hand."""

from __future__ import annotations

import os

from riskloom.plans import customs, overview, shipping, trade
from riskloom.sources.snapshots import publish_days, publish_snapshot


def freight_quotes(*levels: tuple[str, float]) -> list[dict]:
    return [
        {"symbol": "BDIY", "date": day, "close": str(level), "open": str(level), "high": "1", "low": "1", "commodity": "baltic"}
        for day, level in levels
    ]


def test_freight_prior_week_at_its_minimum_gives_no_momentum(spark, feeds):
    quotes = freight_quotes(*[(f"{d}/12/2025", 0.1) for d in range(17, 24)], ("30/12/2025", 0.5), ("29/12/2025", 0.5))
    root = feeds(freight_indices=quotes, tanker_rates=[])
    row = shipping.freight_momentum(spark, root, "2025-12-31").where("prior_7_norm_avg IS NOT NULL").first()
    assert (row.last_7_norm_avg, row.prior_7_norm_avg, row.momentum) == (1.0, 0.0, None)
    scores = {(r.percent_change, r.status_color) for r in shipping.shipping_score(spark, root, "2025-12-31").collect()}
    assert scores == {(0.0, "Yellow")}
    history = shipping.shipping_score_backfill(spark, root, "2025-12-31", "2025-12-31")
    assert {(r.percent_change, r.status_color) for r in history.collect()} == {(0.0, "Yellow")}


def test_imports_score_against_earlier_months(spark, feeds):
    def line(month, quantity):
        return {"year": "2024", "month": str(month), "category": "crude_oil_wti", "quantity": quantity, "date": f"2024-0{month}-01T00:00:00"}

    rows = [line(1, 200_000.0), line(2, 160_000.0), line(3, 36_000.0), line(4, None)]
    scores = customs.imports_score(spark, feeds(customs_lines=rows)).where("commodity = 'Crude Oil (WTI)'").orderBy("month")
    found = [(r.month, r.month_number, r.avg_previous_12_months_quantity, round(r.imports_score, 6), r.status_color) for r in scores.collect()]
    assert found == [
        (2, 3, 200_000, -20.0, "Red"), (3, 2, 180_000, -80.0, "Red Node"), (4, 1, 132_000, -100.0, "Red Node"),
    ]


def test_export_score_adjusts_for_reporting(spark, feeds):
    def flow(month, weight):
        return {
            "refperiodid": 20240001 + 100 * month, "refyear": 2024, "refmonth": month, "period": f"2024{month:02d}", "reportercode": 1,
            "partnercode": 0, "cmdcode": 100199, "cmd_code": 100199, "flowcode": "X", "typecode": "C", "freqcode": "M",
            "netwgt": weight, "primaryvalue": 1.0,
        }

    released = [
        {"datasetcode": m, "reportercode": 1, "period": f"2024{m:02d}", "firstreleased": "2024-01-01T00:00:00", "totalrecords": n}
        for m, n in ((1, 100), (4, 50), (7, 50))
    ]
    root = feeds(trade_flows=[flow(1, 100.0), flow(4, 60.0), flow(7, 10.0)], trade_availability=released)
    rows = trade.export_score(spark, root).where("record_count > 0").orderBy("quarter_num").collect()
    assert [(r.quarter_num, r.total_netwgt, r.netwgt_qoq_change, r.totalrecords_qoq_change) for r in rows] == [
        (20241, 100.0, 0.0, 0.0), (20242, 60.0, -40.0, -50.0),
    ]
    # The mean records change is -25, so -40 - (-50 + 25) = -15.
    assert (rows[1].availability_adjusted_score, rows[1].status_color) == (-15.0, "Red")


def test_published_names_show_the_latest_run(spark, scratch_dir):
    path = os.path.join(scratch_dir, "published_twice")
    for size in (3, 5):
        publish_snapshot(spark.range(size), path)
        assert spark.table("published_twice").count() == size
    days = os.path.join(scratch_dir, "days_twice")
    both = spark.createDataFrame([("2025-01-01", 1), ("2025-01-02", 2)], "as_of string, n int")
    publish_days(both, days, "as_of")
    publish_days(both.where("n = 2").withColumn("n", both.n * 10), days, "as_of")
    assert sorted(r.n for r in spark.table("days_twice").collect()) == [1, 20]


def test_refresh_reports_bad_dates_before_a_score_fails(spark, sf0001, scratch_dir):
    counts = {r.score_name: r.row_count for r in overview.refresh_scores(spark, sf0001, out_root=scratch_dir).collect()}
    assert len(counts) == 8
    assert spark.table("strict_date_violations").count() > 0
    assert spark.table("risk_overview").count() > 0
    assert spark.table("export_score").count() == counts["export_score"]
