"""Backtests and typed feed loads on invented rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from riskloom.plans.hindsight import alert_backtest, forecast_accuracy, price_changes
from riskloom.plans.news import news_score_backfill
from riskloom.plans.typed_feeds import feed_days, load_feed, typed_feeds
from riskloom.sources.feeds import FEED_SCHEMAS, read_feed


def rows_of(spark, name, *rows):
    schema = FEED_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(field.name) for field in schema) for row in rows], schema)


def test_price_changes_hold_the_last_close(spark):
    d = dt.date
    closes = [("A", "x", d(2024, 12, 1), 10.0), ("A", "x", d(2025, 1, 3), 12.0), ("B", "x", d(2025, 1, 2), 0.0), ("B", "x", d(2025, 1, 4), 5.0)]
    prices = spark.createDataFrame(closes, "symbol string, commodity string, day date, close double")
    found = {(r.symbol, r.as_of.day): r.change for r in price_changes(prices, d(2025, 1, 1), d(2025, 1, 4), 2).collect()}
    assert found == {("A", 1): 20.0, ("A", 2): 20.0, ("A", 3): 0.0, ("A", 4): 0.0, ("B", 4): 0.0}


def test_forecasts_meet_the_next_quote(spark, scratch_dir):
    def quote(day, last, **more):
        return {"feed": "commodity", "symbol": "S", "name": "tin", "date": day, "last": last, "url": "u", **more}

    first = quote("01/01/2025", 10.0, forecast1=12.0, forecastdate1="5/1/2025", forecast2=8.0, forecastdate2="01/01/2025",
                  forecast3=9.0, forecastdate3="soon", forecast4=9.0, forecastdate4="01/01/2026")
    rows = [first, first, quote("04/01/2025", 99.0), quote("06/01/2025", None), quote("07/01/2025", 8.0),
            quote("07/01/2025", 10.0, forecast1=1.0, forecastdate1="08/01/2025"), quote("02/01/2025", 1.0, forecast1=5.0, forecastdate1="07/01/2025"),
            quote("09/01/2025", 0.0)]
    rows_of(spark, "price_forecasts", *rows).write.parquet(os.path.join(scratch_dir, "price_forecasts.parquet"))
    found = [tuple(r) for r in forecast_accuracy(spark, scratch_dir).collect()]
    assert found == [("tin", "forecast1", 2, -15.0, 35.0)]


def test_alert_backtest_against_plain_loops(spark, sf001):
    start, end = dt.date(2025, 11, 1), dt.date(2025, 11, 10)
    closes: dict = {}
    for row in read_feed(spark, sf001, "price_history").withColumn("day", feed_days()["price_history"].cast("date")).collect():
        if row.day and row.close is not None:
            series = closes.setdefault((row.symbol, row.commodity), {})
            series[row.day] = max(row.close, series.get(row.day, row.close))
    links = {(r.te_news_commodity, (r.te_commodity_history or "").lower()) for r in read_feed(spark, sf001, "commodity_crosswalk").collect()}

    def price(series, day):
        days = [d for d in series if d <= day]
        return series[max(days)] if days else None

    expected: dict = {}
    for signal in news_score_backfill(spark, sf001, start, end).collect():
        day = dt.date(signal.as_of.year, signal.as_of.month, signal.as_of.day)
        changes = []
        for (_, commodity), series in closes.items():
            before = price(series, day) if (signal.commodity, commodity.lower()) in links else None
            if before:
                changes.append(100 * (price(series, day + dt.timedelta(28)) - before) / before)
        if changes:
            expected.setdefault(signal.status_color, []).append(sum(changes) / len(changes))
    found = {r.status_color: (r.signal_count, r.mean_change, r.rising_share) for r in alert_backtest(spark, sf001, start, end).collect()}
    assert expected and found.keys() == expected.keys()
    for status, changes in expected.items():
        assert found[status] == pytest.approx((len(changes), sum(changes) / len(changes), sum(c > 0 for c in changes) / len(changes)))


def test_loads_replace_and_set_undated_rows_aside(spark, scratch_dir):
    texts = ["1/2/2025 10:00:00", "03/02/2025", " 03/02/2025", "31/02/2025", None, "03/02/2025"]
    raw = rows_of(spark, "news_tagged", *[{"id": "a", "url": "u", "date": text} for text in texts])
    day = feed_days()["news_tagged"]
    for _ in range(2):
        load_feed(raw, day, f"{scratch_dir}/news_tagged", "news_tagged")
        assert {str(r.feed_month) for r in spark.table("typed_news_tagged").collect()} == {"2025-02-01"}
        assert spark.table("typed_news_tagged").count() == 3
        assert {r.date for r in spark.table("undated_news_tagged").collect()} == {" 03/02/2025", "31/02/2025", None}
    load_feed(raw.limit(0), day, f"{scratch_dir}/news_tagged", "news_tagged")
    assert spark.table("typed_news_tagged").count() == spark.table("undated_news_tagged").count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_load_report_adds_up(spark, request, scratch_dir, folder):
    root = request.getfixturevalue(folder)
    report = typed_feeds(spark, root, scratch_dir).collect()
    assert len({(r.feed, r.month) for r in report}) == len(report)
    for name in feed_days():
        assert sum(r.row_count for r in report if r.feed == name) == read_feed(spark, root, name).count()
    assert all(r.month is None or r.month.day == 1 for r in report)
