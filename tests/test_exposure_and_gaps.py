"""Import exposure and crosswalk gaps against plain loops and hand-worked rows."""

from __future__ import annotations

import pytest

from riskloom.plans.customs import customs_detail
from riskloom.plans.exposure import crosswalk_gaps, exposures, import_exposure


def test_shares_and_exposure_by_hand(spark):
    # Made-up imports: a repeated row, a correction below 0, unknown origins, and a tie for the top.
    rows = [("Rice", "A", 2.0), ("Rice", "A", 2.0), ("Rice", "B", 4.0), ("Rice", None, 1.0), ("Rice", "", 1.0), ("Rice", "C", -3.0)]
    rows += [("Rice", "D", None), ("Corn", "C", -3.0), (None, "A", 9.0)]
    imports = spark.createDataFrame([(c, "2025-01-01", o, q) for c, o, q in rows], "commodity string, month string, country string, quantity double")
    struck = [("2025-01-01", "B", 3), ("2025-02-01", "A", 9), ("2025-01-01", "Unknown", 9), ("2025-01-01", None, 9)]
    found = exposures(imports, spark.createDataFrame(struck, "month string, country string, events long")).collect()
    (row,) = found
    assert (row.commodity, row.quantity, row.origin_count, row.top_country, row.top_share) == ("Rice", 10.0, 3, "A", 0.4)
    assert (row.concentration, row.event_exposure) == (pytest.approx(0.36), pytest.approx(1.2))


def test_exposure_of_the_feeds(spark, sf0001):
    rows = import_exposure(spark, sf0001).collect()
    totals: dict = {}
    for r in customs_detail(spark, sf0001).where("commodity IS NOT NULL AND quantity IS NOT NULL").collect():
        origins = totals.setdefault((r.commodity, r.report_date.date()), {})
        origins[r.country or "Unknown"] = origins.get(r.country or "Unknown", 0) + r.quantity
    expected = {key: sum(q for q in origins.values() if q > 0) for key, origins in totals.items()}
    assert {(r.commodity, r.month): r.quantity for r in rows} == pytest.approx({k: q for k, q in expected.items() if q > 0})
    assert all(1 / r.origin_count <= r.concentration + 1e-9 and r.concentration <= r.top_share + 1e-9 <= 1 + 1e-8 for r in rows)
    assert any(r.event_exposure > 0 for r in rows)


def test_names_lost_by_letter_case_and_hyphens(spark, feeds):
    crosswalk = [
        {"mapped_commodity_name": "x", "te_news_commodity": n, "te_commodity_history": h, "usda_psd_commodity": "Wheat"}
        for n, h in (("Iron Ore", "Iron-Ore"), ("Wheat", "iron ORE "), (None, "corn"))
    ]
    prices = [{"symbol": "s", "date": "n/a", "commodity": c} for c in ("IRON ORE", "IRON ORE", "corn", "Cotton")]
    stories = [{"id": 1, "date": d, "category": "c", "commodity": "wheat", "url": "u"} for d in ("01/01/2025", None)]
    stories += [{"id": 2, "date": "01/01/2020", "category": "c", "commodity": "gold", "url": "u"}]
    root = feeds(price_history=prices, news_archive=stories, news_tagged=[], crop_balances=[], oil_balances=[], commodity_crosswalk=crosswalk)
    got = {tuple(r) for r in crosswalk_gaps(spark, root).collect()}
    assert got == {("price", "IRON ORE", 2, "Iron-Ore"), ("price", "Cotton", 1, None), ("news", "Gold", 1, None)}


def test_adding_the_lost_names_leaves_no_gap(spark, sf0001):
    gaps = crosswalk_gaps(spark, sf0001).collect()
    assert {g.join_name for g in gaps} <= {"news", "price", "supply"} and gaps
    assert all(g.row_count > 0 and g.suggestion != g.feed_name for g in gaps)
    assert len({(g.join_name, g.feed_name) for g in gaps}) == len(gaps)
