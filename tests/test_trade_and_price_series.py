"""Trade totals, supplier ranks, price moves and regimes, and import forecasts against plain computations."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.plans import customs
from riskloom.plans.import_outlook import forecast, import_forecast, outlook
from riskloom.plans.price_moves import REGIME_COST, daily_moves, price_move_ranges, price_regimes, steady_runs
from riskloom.plans.suppliers import dependence, supplier_dependence
from riskloom.plans.trade_totals import export_totals, trade_totals
from riskloom.sources.feeds import read_feed
from tests.compare import assert_same_rows, plan_sql


def test_trade_totals_match_sql(spark, sf0001):
    assert assert_same_rows(trade_totals(spark, sf0001), sf0001, plan_sql("exports_by_code_level.sql"), digits=4) > 0


def test_short_codes_and_missing_weights(spark):
    # Made-up flows: a code that lost its leading zero, a repeated row, imports, and a value of 0.
    flows = [(1, 9, 71310, 1.0, 30.0, "X"), (1, 9, 71310, 1.0, 30.0, "X"), (2, 9, 71320, None, 40.0, "X"), (1, 9, 100630, 5.0, 0.0, "M"),
             (1, 8, 100630, None, 0.0, "X")]
    table = spark.createDataFrame(flows, "reportercode long, partnercode long, cmdcode long, netwgt double, primaryvalue double, flowcode string")
    rows = export_totals(table.withColumns({"refyear": F.lit(2025), "refmonth": F.lit(5)})).where("period_type = 'quarter'").collect()
    got = {(r.partnercode, r.code): (r.netwgt, r.primaryvalue, r.reporter_count, r.value_share) for r in rows}
    assert got[9, ""] == got[9, "07"] == got[9, "0713"] == (2.0, 100.0, 2, 1.0)
    assert got[9, "071310"] == (2.0, 60.0, 1, 0.6) and got[9, "071320"] == (None, 40.0, 1, 0.4)
    assert got[8, ""] == (None, 0.0, 1, 1.0) and got[8, "10"] == (None, 0.0, 1, None)
    assert {str(r.period_start) for r in rows} == {"2025-04-01"}


def dense_importance(flows: list[tuple]) -> dict[int, float]:
    """The importance equation solved as one linear system."""
    codes = sorted({c for r, p, *_ in flows for c in (r, p)} - {0})
    place, n = {c: i for i, c in enumerate(codes)}, len(codes)
    sides = np.zeros((2, n, n))
    for reporter, partner, flow, value in flows:
        if flow in "XM" and 0 not in (reporter, partner) and reporter != partner:
            s, c = (reporter, partner) if flow == "X" else (partner, reporter)
            sides["XM".index(flow), place[s], place[c]] += value
    supply = np.maximum(sides.max(axis=0), 0)
    totals = supply.sum(axis=0)
    shares = np.where(totals > 0, supply / np.where(totals > 0, totals, 1), 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n))
    return dict(zip(codes, solved))


@pytest.mark.parametrize("seed", [1, 2])
def test_supplier_importance_solves_its_equation(spark, seed):
    # Made-up trade: a ring of countries that changes slowly, a hub, corrections below 0, and countries without supply.
    draw = random.Random(seed)
    flows = [(i, i % 12 + 1, "X", 10.0) for i in range(1, 13)] + [(50, i, "X", draw.random()) for i in range(1, 6)]
    flows += [(draw.randint(0, 20), draw.randint(0, 20), draw.choice("XM"), draw.uniform(-1, 5)) for _ in range(20 * seed)]
    flows += [(60, 61, "RX", 1.0), (62, 0, "X", 9.0), (1, 1, "X", 9.0)]
    table = spark.createDataFrame(flows, "reportercode long, partnercode long, flowcode string, primaryvalue double")
    got = {r.countrycode: r.importance for r in dependence(table).collect()}
    expected = dense_importance(flows)
    assert got.keys() == expected.keys()
    assert all(abs(got[c] / expected[c] - 1) < 1e-4 for c in expected)
    assert sum(got.values()) == pytest.approx(1)


def test_supplier_table(spark, sf0001):
    rows = supplier_dependence(spark, sf0001).collect()
    flows = read_feed(spark, sf0001, "trade_flows").select("reportercode", "partnercode", "flowcode", "primaryvalue").collect()
    expected = dense_importance([tuple(f) for f in flows])
    assert {r.countrycode for r in rows} == expected.keys()
    assert all(abs(r.importance / expected[r.countrycode] - 1) < 1e-4 for r in rows)
    assert sum(r.customer_count for r in rows) == sum(r.supplier_count for r in rows) > 0


def test_move_ranges_stay_within_their_error(spark, sf001):
    prices_feed = read_feed(spark, sf001, "price_history")
    moves: dict = {}
    for r in daily_moves(prices_feed).collect():
        for span, start in (("month", r.day.replace(day=1)), ("year", r.day.replace(month=1, day=1))):
            moves.setdefault((r.commodity, span, start), []).append(r.move)
    rows = price_move_ranges(spark, sf001).collect()
    assert {(r.commodity, r.span_type, r.span_start): r.move_count for r in rows} == {k: len(v) for k, v in moves.items()}
    for r in rows:
        values = np.array(moves[r.commodity, r.span_type, r.span_start])
        for q, value in zip((0.01, 0.05, 0.5, 0.95, 0.99), (r.p01, r.p05, r.p50, r.p95, r.p99)):
            assert (values < value).mean() <= q + 0.002 and (values <= value).mean() >= q - 0.002


def test_daily_moves_skip_gaps_and_revisions(spark):
    # Made-up prices: a day twice, letter cases, a day without a price, and a price of 0.
    rows = [("a", "01/01/2025", 10.0, "Corn"), ("a", "2025-01-01", 20.0, "corn"), ("a", "02/01/2025", None, "Corn"),
            ("a", "5/1/2025", 30.0, "CORN"), ("a", "06/01/2025", 0.0, "corn"), ("a", "07/01/2025", 5.0, "corn"), ("a", "n/a", 9.0, "corn")]
    table = spark.createDataFrame(rows, "symbol string, date string, close double, commodity string")
    assert sorted((r.day.day, r.move) for r in daily_moves(table).collect()) == [(5, 50.0), (6, -100.0)]


def run_cost(values: list[float]) -> float:
    mean = sum(values) / len(values)
    return REGIME_COST + sum((v - mean) ** 2 for v in values)


def test_runs_cost_as_little_as_any_cut():
    draw = random.Random(4)
    for size in [1, 2, 5, 9, 9, 9]:
        values = [draw.choice([0, 0.2, 0.5]) + draw.random() / 10 for _ in range(size)]
        cuts = [c for k in range(size) for c in itertools.combinations(range(1, size), k)]
        costs = {c: sum(run_cost(values[a:b]) for a, b in zip((0, *c), (*c, size))) for c in cuts}
        found = steady_runs(values)
        assert found[0] == 0 and costs[tuple(found[1:])] == pytest.approx(min(costs.values()))
    assert steady_runs([1.0] * 50) == [0]


def test_forecast_equals_a_plain_loop(spark, sf001):
    q = {i: v for i, v in enumerate([random.Random(9).uniform(0, 100) for _ in range(30)], 1)}
    level, trend, season = sum(q[i] for i in range(1, 13)) / 12, 0.0, {}
    season = {i: q[i] - level for i in range(1, 13)}
    for i in range(13, 31):
        old, old_trend = level, trend
        level = 0.3 * (q[i] - season[i - 12]) + 0.7 * (old + old_trend)
        trend = 0.1 * (level - old) + 0.9 * old_trend
        season[i] = 0.3 * (q[i] - level) + 0.7 * season[i - 12]
    expected = [max(0, level + h * trend + season[30 + h - 12]) for h in range(1, 13)]
    assert forecast(np.array(list(q.values()))).tolist() == pytest.approx(expected)

    rows = import_forecast(spark, sf001).collect()
    assert len(rows) == 12 * len({r.commodity for r in rows}) == 12 * len(customs.IMPORT_UNIVERSE)
    assert {str(r.month) for r in rows} == {f"2026-{m:02}-01" for m in range(1, 13)}


def test_steady_imports_are_forecast_without_error():
    months = pd.date_range("2023-01-01", periods=24, freq="MS").date
    series = pd.DataFrame({"commodity": "Rice", "month": months, "quantity": [float(m.month) for m in months]})
    found = outlook(series)
    assert found["forecast"].tolist() == pytest.approx(range(1, 13))
    assert found["model_error"].max() == pytest.approx(0) and found["last_year_error"].max() == 0
    assert outlook(series.head(23)).empty
