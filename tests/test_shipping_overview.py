"""Freight scores, snapshot refresh, risk overview and the date pre-flight."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskloom.plans import overview, shipping
from riskloom.sources.snapshots import publish_days, publish_snapshot, write_snapshot


def test_momentum_means_in_unit_range(spark, sf001):
    df = shipping.freight_momentum(spark, sf001, "2025-12-31")
    assert df.count() > 0
    for c in ("last_7_norm_avg", "prior_7_norm_avg"):
        assert df.where((F.col(c) < 0) | (F.col(c) > 1)).count() == 0


def test_shipping_score_has_every_weighted_commodity(spark, sf001):
    df = shipping.shipping_score(spark, sf001, "2025-12-31")
    assert df.count() == len(shipping.FREIGHT_WEIGHTS)
    assert df.where("score_change != percent_change").count() == 0


def test_quiet_day_is_yellow(spark, sf001):
    df = shipping.shipping_score(spark, sf001, "2023-01-01")
    assert {r.status_color for r in df.collect()} == {"Yellow"}


def test_shipping_backfill_day_equals_single_day(spark, sf001):
    hist = shipping.shipping_score_backfill(spark, sf001, "2025-12-20", "2025-12-31")
    assert hist.count() == 12 * len(shipping.FREIGHT_WEIGHTS)
    single = shipping.shipping_score(spark, sf001, "2025-12-28")
    day = hist.where(F.col("as_of") == F.lit("2025-12-28").cast("date")).drop("as_of")

    def rounded(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    assert rounded(single) == rounded(day)


def test_history_rerun_replaces_days(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "shipping_days")
    publish_days(shipping.shipping_score_backfill(spark, sf001, "2025-12-01", "2025-12-03"), path, "as_of")
    publish_days(shipping.shipping_score_backfill(spark, sf001, "2025-12-03", "2025-12-04"), path, "as_of")
    written = spark.table(os.path.basename(path))
    assert written.count() == 4 * len(shipping.FREIGHT_WEIGHTS)
    latest = shipping.shipping_score_backfill(spark, sf001, "2025-12-03", "2025-12-04")
    day = written.where(F.col("as_of") == F.lit("2025-12-03").cast("date")).select(*latest.columns)
    assert sorted(map(tuple, day.collect())) == sorted(
        map(tuple, latest.where(F.col("as_of") == F.lit("2025-12-03").cast("date")).collect())
    )


def test_refresh_defaults_to_shared_folder(spark, sf0001):
    counts = overview.refresh_scores(spark, sf0001, "2025-12-31").collect()
    table = spark.table("imports_score")
    assert table.count() == {r.score_name: r.row_count for r in counts}["imports_score"]
    assert all(overview.SNAPSHOT_FOLDER in path for path in table.inputFiles())


def test_overview_worst_is_worst(spark, sf0001):
    df = overview.risk_overview(spark, sf0001)
    order = {"Red Node": 0, "Red": 1, "Yellow": 2, "Green": 3}
    cols = ["price_status", "news_status", "shipping_status", "imports_status", "exports_status", "supply_status"]
    for r in df.collect():
        present = [order[r[c]] for c in cols if r[c] is not None]
        assert (r.worst_status is None) == (not present)
        if present:
            assert order[r.worst_status] == min(present)
    assert df.where(F.col("commodity").isNull()).count() == 0
    assert df.count() == df.select("commodity").distinct().count()


def test_odd_tables_run_every_score(spark, odd_dir):
    # The odd folder holds repeated rows, repeated keys and NULLs.
    jobs = overview.score_jobs(spark, odd_dir, "2025-12-31")
    for name, df in jobs.items():
        assert df.count() >= 0, name


def test_freight_momentum_matches_sql(spark, sf001):
    from tests.compare import assert_same_rows, plan_sql

    df = shipping.freight_momentum(spark, sf001, "2025-12-31")
    assert assert_same_rows(df, sf001, plan_sql("freight_index_momentum.sql")) > 0


def test_violations_match_sql(spark, sf001):
    from tests.compare import assert_same_rows, plan_sql

    df = overview.strict_date_violations(spark, sf001)
    assert assert_same_rows(df, sf001, plan_sql("unparseable_dates.sql")) > 0


def test_overview_from_snapshots_equals_recomputed(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "snap")
    overview.refresh_scores(spark, sf0001, "2025-12-31", out)
    from_snap = overview.risk_overview(spark, sf0001, "2025-12-31", scores={name: spark.table(name) for name in overview.score_jobs(spark, sf0001, "2025-12-31")})
    direct = overview.risk_overview(spark, sf0001, "2025-12-31")
    assert sorted(map(tuple, from_snap.collect())) == sorted(map(tuple, direct.collect()))


def test_status_changes_brute_force(spark, sf001):
    from riskloom.streaming import backfills

    start, end = "2025-11-01", "2025-12-31"
    got = {
        (r.score_name, r.commodity, str(r.as_of), r.previous_status, r.status_color)
        for r in backfills.status_changes(spark, sf001, start, end).collect()
    }
    expected = set()
    histories = {
        "news_score": backfills.news_score_backfill(spark, sf001, start, end).select(
            "commodity", "as_of", "status_color"
        ),
        "shipping_score": backfills.shipping_score_backfill(spark, sf001, start, end).select(
            F.col("commodity_name").alias("commodity"), "as_of", "status_color"
        ),
    }
    for score_name, hist in histories.items():
        series = {}
        for r in hist.collect():
            series.setdefault(r.commodity, []).append((r.as_of, r.status_color))
        for commodity, days in series.items():
            days.sort()
            for (_, before), (day, now) in zip(days, days[1:]):
                if before != now:
                    expected.add((score_name, commodity, str(day), before, now))
    assert got == expected


def test_shipping_history_table_matches_sql(spark, sf001):
    from tests.compare import assert_same_rows, plan_sql

    df = shipping.shipping_history(spark, sf001)
    assert assert_same_rows(df, sf001, plan_sql("freight_quote_history.sql")) > 0


def test_stopped_run_is_never_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stopped_table")
    publish_snapshot(spark.range(3), path)
    # A run that stops after writing its files and before the table shows them.
    write_snapshot(spark.range(100), path)
    assert spark.table("stopped_table").count() == 3
    publish_snapshot(spark.range(5), path)
    assert spark.table("stopped_table").count() == 5


def test_publish_view_is_live(spark):
    from riskloom.sources.snapshots import publish_view

    publish_view(spark.range(4), "riskloom_test_view")
    assert spark.sql("SELECT count(*) AS n FROM riskloom_test_view").first().n == 4


def test_command_line_preflight_and_refresh(spark, sf0001, scratch_dir, capsys):
    from riskloom.__main__ import main

    main(["preflight", "--root", sf0001])
    assert "strict_date_violations" in capsys.readouterr().out
    assert spark.table("strict_date_violations").where("table_name = 'price_history'").count() > 0
    main(["refresh", "--root", sf0001, "--out", os.path.join(scratch_dir, "cli")])
    assert spark.table("shipping_score").count() == len(
        shipping.FREIGHT_WEIGHTS
    )
