"""Episodes and the live news board against plain loops and SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskloom.plans.episodes import event_episodes, joined_periods, with_overlaps
from riskloom.plans.episodes import alert_episodes, alert_periods
from riskloom.sources.feeds import FEED_SCHEMAS
from riskloom.streaming.news_board import live_news_board
from tests.compare import assert_same_rows, plan_sql

DAY = dt.timedelta(days=1)


def day(number: int) -> dt.date:
    return dt.date(2025, 1, 1) + number * DAY


def days_of(first: dt.date, last: dt.date) -> set[dt.date]:
    return {first + i * DAY for i in range((last - first).days + 1)}


def plain_episodes(periods: set[tuple]) -> dict[tuple, tuple]:
    """``(commodity, score, first)`` to ``(last, severity, overlap_count, overlap_days)``, day by day."""
    alert: dict = {}
    for commodity, score, first, last, severity in periods:
        for d in days_of(first, last):
            levels = alert.setdefault((commodity, score), {})
            levels[d] = min(severity, levels.get(d, 9))
    found = []
    for (commodity, score), levels in alert.items():
        for first in (d for d in levels if d - DAY not in levels):
            last = first
            while last + DAY in levels:
                last += DAY
            found.append((commodity, score, first, last, min(levels[d] for d in days_of(first, last))))
    out = {}
    for commodity, score, first, last, severity in found:
        shared = [days_of(f, l) & days_of(first, last) for c, s, f, l, _ in found if c == commodity and s != score]
        out[commodity, score, first] = last, severity, sum(map(bool, shared)), len(set().union(*shared))
    return out


def spark_episodes(periods) -> dict[tuple, tuple]:
    rows = with_overlaps(joined_periods(periods, ["commodity", "score_name"])).collect()
    return {(r.commodity, r.score_name, r.first_day): (r.last_day, r.severity, r.overlap_count, r.overlap_days) for r in rows}


def test_joined_and_overlapping_periods(spark):
    # Made-up alerts: periods that touch, overlap, lie in each other, repeat, or leave one free day.
    spans = [
        ("Wheat", "news", 1, 3, 1), ("Wheat", "news", 4, 4, 0), ("Wheat", "news", 6, 6, 1), ("Wheat", "price", 3, 9, 1),
        ("Wheat", "price", 4, 5, 0), ("Wheat", "price", 4, 5, 0), ("Wheat", "imports", 9, 40, 1), ("Rice", "news", 1, 50, 1),
    ]
    periods = {(c, s, day(a), day(b), severity) for c, s, a, b, severity in spans}
    table = spark.createDataFrame(list(periods), "commodity string, score_name string, first_day date, last_day date, severity int")
    assert spark_episodes(table) == plain_episodes(periods)
    assert spark_episodes(table.limit(0)) == {}


def test_alert_episodes_of_all_scores(spark, sf0001):
    start, end = dt.date(2025, 3, 1), dt.date(2025, 9, 30)
    periods = {tuple(r) for r in alert_periods(spark, sf0001, start, end).collect()}
    assert {p[1] for p in periods} >= {"news", "price", "imports", "exports"}
    expected = plain_episodes(periods)
    got = alert_episodes(spark, sf0001, start, end).collect()
    names = ["Red Node", "Red"]
    assert {
        (r.commodity, r.score_name, r.first_day): (r.last_day, names.index(r.worst_status), r.overlap_count, r.overlap_days) for r in got
    } == expected
    assert spark.table("alert_episodes").count() == len(expected)


def test_event_episodes_match_sql(spark, sf001):
    assert assert_same_rows(event_episodes(spark, sf001), sf001, plan_sql("chained_events.sql")) > 0


def test_events_seven_days_apart_stay_together(spark, scratch_dir):
    # Made-up events, one repeated, at places of which one has no country.
    events = [("Port", "A", d, "Conflict") for d in ("2025-01-01", "2025-01-08", "2025-01-16", "2025-01-16")]
    events += [("Port", None, "2025-01-02", "x"), ("Port", None, "2025-02-30", "x"), ("Port", "A", "2025-1-09", "x")]
    table = spark.createDataFrame(events, "location string, location_country_name string, date string, category string")
    table.withColumn("action_cameo_code_level_0_name", F.lit("Fight")).write.parquet(os.path.join(scratch_dir, "event_records.parquet"))
    got = {tuple(r)[1:] for r in event_episodes(spark, scratch_dir).collect()}
    assert got == {
        ("A", dt.date(2025, 1, 1), dt.date(2025, 1, 8), 2, 2, 1), ("A", dt.date(2025, 1, 16), dt.date(2025, 1, 16), 1, 1, 1),
        (None, dt.date(2025, 1, 2), dt.date(2025, 1, 2), 1, 0, 1),
    }


def deliver(spark, folder: str, stories: list[tuple]) -> None:
    """Puts one more file of made-up stories into the wire's folder."""
    schema = FEED_SCHEMAS["news_tagged"]
    rows = [tuple({"id": i, "title": t, "date": d, "tag": tag}.get(f.name) for f in schema) for i, t, d, tag in stories]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/news_tagged.parquet")


def plain_board(stories: list[tuple]) -> dict[tuple, tuple]:
    board: dict = {}
    for slug, title, date, tag in set(stories):
        if title is None or slug == "BAID" or date[:2] == "ye":
            continue
        told = dt.datetime.strptime(date, "%d/%m/%Y %H:%M:%S" if " " in date else "%d/%m/%Y")
        for back in range(7):
            key = slug.title(), told.date() - back * DAY
            n, bad, last = board.get(key, (0, 0, told))
            board[key] = n + 1, bad + (tag != "NEUTRAL"), max(last, told)
    return board


@pytest.mark.parametrize("restarts", [True, False])
def test_board_takes_late_and_repeated_stories_once(spark, scratch_dir, restarts):
    batches = [
        [("wheat", "a", "10/03/2025 09:30:00", "NEUTRAL"), ("wheat", "b", "11/03/2025", "NEGATIVE"), ("rice", None, "11/03/2025", "x")],
        [("wheat", "b", "11/03/2025", "NEGATIVE"), ("wheat", "late", "02/01/2023 10:00:00", None), ("BAID", "f", "11/03/2025", "x")],
        [("wheat", "a", "10/03/2025 09:30:00", "NEUTRAL"), ("wheat", "a", "10/03/2025 09:30:01", "NEUTRAL"), ("rice", "c", "yesterday", "x")],
    ]
    for batch in batches:
        deliver(spark, scratch_dir, batch)
        if restarts:
            live_news_board(spark, scratch_dir, f"{scratch_dir}/state")
    # The last call finds nothing new if each file was taken in before.
    got = live_news_board(spark, scratch_dir, f"{scratch_dir}/state").collect()
    assert {(r.commodity, r.window_start): (r.story_count, r.bad_count, r.last_story) for r in got} == plain_board(sum(batches, []))
