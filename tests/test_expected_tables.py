"""Curated tables on a few invented rows, with every value worked out by hand."""

from __future__ import annotations

import datetime as dt

from riskloom.plans import forecasts, shipping, trade


def estimate(day: str, value: float | None, country: str = "US", name: str = "Wheat", attribute: str = "Production") -> dict:
    return {
        "commodity_code": 1, "commodity_description": name, "country_code": country, "country_name": country, "attribute_id": 28,
        "attribute_description": attribute, "unit_id": 8, "month": 1, "calendar_year": 2024, "curr_date": day, "value": value,
    }


def barrels(day: str, flow: str, value: float | None, product: str = "CRUDEOIL", area: str = "US", unit: str = "KBD") -> dict:
    return {
        "ref_area": area, "date": day, "energy_product": product, "flow_breakdown": flow, "unit_measure": unit,
        "unit_description": "Thousand Barrels per day" if unit == "KBD" else "Thousand tons", "obs_value": value, "assessment_code": 1,
    }


def released(period: str, records: int | None, reporter: int = 1, last: str | None = None) -> dict:
    return {"datasetcode": 1, "reportercode": reporter, "period": period, "totalrecords": records, "lastreleased": last, "prev_periods": 202312}


def test_availability_per_quarter_and_typed(spark, feeds):
    rows = [released("202401", 5, last="2024-02-03T04:05:06.789"), released("202403", None, last="7/2/2024"), released("202403", 2), released("202404", 9)]
    root = feeds(trade_availability=rows)
    quarters = trade.reporter_quarter_availability(spark, root).collect()
    assert {(r.reportercode, r.refyear, r.quarter, r.quarter_num): r.total_records_quarter for r in quarters} == {
        (1, 2024, 1, 20241): 7.0, (1, 2024, 2, 20242): 9.0,
    }
    typed = trade.trade_availability_history(spark, root).collect()
    assert {r.prev_periods_date for r in typed} == {dt.datetime(2023, 12, 1)}
    assert {(r.period_date.month, r.lastreleased_ts) for r in typed} == {
        (1, dt.datetime(2024, 2, 3, 4, 5, 6, 789000)), (3, dt.datetime(2024, 2, 7)), (3, None), (4, None),
    }


def test_world_exports_join_releases_and_crosswalk(spark, feeds):
    flows = [
        {"reportercode": r, "period": "202401", "refperiodid": 20240101, "cmdcode": code, "primaryvalue": value, "isleaf": True}
        for r, code, value in ((1, 100199, 5.0), (2, 999999, 6.0))
    ]
    crosswalk = [{"sub_commodity": s, "mapped_commodity_name": s, "comtrade_hs_codes": c} for s, c in (("Grain", 100199), ("Unsold", 5))]
    root = feeds(trade_flows=flows, trade_availability=[released("202401", 8), released("202402", 9)], commodity_crosswalk=crosswalk)
    rows = trade.world_exports(spark, root).collect()
    assert {(r.primaryvalue, r.totalrecords, r.avail_period, r.mapped_commodity_name, r.date and r.date.day) for r in rows} == {
        (5.0, 8, "202401", "Grain", 1), (6.0, None, None, None, 1), (None, None, None, "Unsold", None),
    }
    assert {r.commodity for r in rows if r.primaryvalue == 6.0} == {"Other"}


def test_freight_history_is_typed(spark, feeds):
    tankers = [{"route": r, "date": "02/01/2024", "price": 7.5} for r in ("dirty", "clean", "other")]
    quote = {"symbol": "BDIY", "date": "03/01/2024", "open": None, "high": "4,256.28", "low": "1", "close": "2,000", "commodity": "baltic"}
    rows = shipping.shipping_history(spark, feeds(tanker_rates=tankers, freight_indices=[quote])).collect()
    assert (rows[0].symbol, rows[0].date, rows[0].open, rows[0].high, rows[0].close) == ("BDIY", dt.datetime(2024, 1, 3), None, 4256.28, 2000.0)
    assert {(r.date.day, r.open, r.high, r.low, r.close) for r in rows[1:]} == {(2, None, 7.5, 7.5, 7.5)} and len(rows) == 3


def test_mining_notes_in_every_date_layout(spark, feeds):
    days = ["2024-02-03", "3/2/2024", "02/13/2024", "03/02/2024 10:11:12", "2024-2-3 1:2:3", "soon", None]
    notes = [{"feed": "digital", "forecast_extracted": d, "commodities": "iron-ore", "reasons": str(i)} for i, d in enumerate(days)]
    notes.append({"feed": "crop", "forecast_extracted": days[0], "commodities": "wheat"})
    rows = forecasts.digital_summary_table(spark, feeds(market_commentary=notes)).collect()
    third = dt.date(2024, 2, 3)
    assert [r.forecast_extracted for r in sorted(rows, key=lambda r: r.summaries)] == [third, third, dt.date(2024, 2, 13), third, third, None, None]
    assert {r.Commodity for r in rows} == {"Iron Ore"}
