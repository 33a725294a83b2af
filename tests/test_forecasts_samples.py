"""Forecast unpivoting, commentary tables and typed CSV samples on built rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.plans import forecasts, samples

WIDE = (
    "symbol string, name string, last double, unit string, url string, importance long, "
    "forecast1 double, forecastdate1 string, forecast2 double, forecastdate2 string, "
    "forecast3 double, forecastdate3 string, forecast4 double, forecastdate4 string, "
    "forecast1_perc_change double, forecast2_perc_change double, "
    "forecast3_perc_change double, forecast4_perc_change double"
)


@pytest.fixture()
def wide(spark):
    # Made-up quotes; the second has missing horizons.
    rows = [
        ("W1", "wheat", 5.0, "USd/Bu", "u1", 1, 5.1, "31/3/2026", 5.2, "30/06/2026", 5.3, "30/09/2026",
         5.4, "31/12/2026", 2.0, 4.0, 6.0, 8.0),
        ("W2", "corn", 4.0, "USd/Bu", "u2", 2, None, None, 4.2, "30/06/2026", None, None, None, None,
         None, 5.0, None, None),
    ]
    return spark.createDataFrame(rows, WIDE)


def test_four_rows_per_quote(wide):
    rows = forecasts.commodity_forecast(wide)
    assert rows.count() == 4 * wide.count()
    assert rows.columns[:2] == ["symbol", "Commodity"]
    first = rows.where("symbol = 'W1' AND forecast_type = 'forecast1'").first()
    assert first.forecast_value == 5.1 and first.forecast_change == 2.0
    assert str(first.forecast_date) == "2026-03-31 00:00:00"
    assert rows.where("symbol = 'W2' AND forecast_value IS NULL").count() == 3


def test_digital_variants_keep_text_dates(wide):
    text = forecasts.digital_forecast(wide)
    assert dict(text.dtypes)["forecast_date"] == "string"
    values = forecasts.digital_forecast_values(wide)
    assert "forecast_change" not in values.columns and "name" in values.columns
    assert forecasts.shipping_forecast(wide).columns[1] == "Index"


def test_commodity_summary_keeps_valid_dates(spark):
    # Made-up analyst opinions with valid and invalid date texts.
    rows = [
        ("brent-crude-oil", "01/02/2025", "up", "supply cut", "SA"),
        ("crb", " 03/04/2025 ", "down", "demand", None),
        ("wheat", "3/4/2025", "up", "weather", "US"),
        ("corn", "03/04/2025", "up", None, "US"),
    ]
    df = spark.createDataFrame(rows, "id string, date string, reason_type string, opinion string, countries string")
    out = forecasts.commodity_summary(df).collect()
    assert [r.Commodity for r in out] == ["Brent", "CRB Index"]
    assert str(out[1].forecast_extracted) == "2025-04-03"


def test_shipping_indices_full_join(spark):
    # Made-up index quotes and commentary.
    quotes = spark.createDataFrame([("BDI", "Baltic Dry", 1500.0), ("X", "Other", 1.0)], "symbol string, name string, last double")
    notes = spark.createDataFrame(
        [("2025-01-02", "baltic", "rates up"), ("2025-01-02", "harpex", "flat")],
        "forecast_extracted string, commodities string, summaries string",
    )
    out = forecasts.shipping_indices(quotes, notes)
    assert out.count() == 3
    assert out.where("symbol = 'BDI' AND Index = 'Baltic Dry'").count() == 1


def test_typed_csv_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "business.csv")
    # Made-up business review rows; one has a bad date and a quoted comma.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Date,Customer ID,Customer Name,Region,Segment,Service,Goal,Billed,Cost,Channel,Id\n")
        fh.write('1/31/2024,C1,"Acme, Inc",Texas,SMB,Support,1000.50,900.25,100,Direct,7\n')
        fh.write("13/45/2024,C2,Beta,Ohio,Ent,Cloud,x,1,2,Partner,8\n")
    fixed = samples.business_review(spark, path)
    rows = fixed.collect()
    assert rows[0].customer_name == "Acme, Inc"
    assert str(rows[0].date) == "2024-01-31 00:00:00" and rows[1].date is None
    assert rows[1].revenue_goal is None and rows[0].distinct_id == 7
    assert dict(fixed.dtypes)["cost"] == "decimal(18,4)"
    assert fixed.schema["customer_region"].metadata["geographic_role"] == "STATE"
    floating = samples.business_review(spark, path, money=T.DoubleType())
    assert dict(floating.dtypes)["cost"] == "double"


def test_crop_outlook_strict(spark):
    # Made-up outlook rows.
    ok = spark.createDataFrame([("US", "1/2/2025")], "countries string, report_date string")
    assert forecasts.crop_outlook(ok).first().Date is not None
    bad = spark.createDataFrame([("US", "2025-01-02")], "countries string, report_date string")
    with pytest.raises(Exception, match="unparseable"):
        forecasts.crop_outlook(bad).collect()


def test_web_analytics_integers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "web.csv")
    header = ",".join(f"h{i}" for i in range(19))
    # Made-up analytics row.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        fh.write("2/29/2024," + ",".join(str(i) for i in range(17)) + ",launch\n")
    df = samples.web_analytics(spark, path)
    row = df.first()
    assert row.new_visitors_seo == 0 and row.paid_conversion == 16 and row.events == "launch"
    assert sum(1 for _, t in df.dtypes if t == "bigint") == 17
    assert df.where(F.col("date").isNull()).count() == 0


def test_geo_events_cast_and_tag(spark):
    from riskloom.plans import events

    # Made-up event rows with one unparseable coordinate.
    df = spark.createDataFrame(
        [("IL", "Israel", "31.77", "35.21", "t1"), ("XX", None, "n/a", "1.5", "t2")],
        "location_country string, location_country_name string, loc_lat string, loc_lon string, title string",
    )
    out = events.geo_events(df)
    rows = out.collect()
    assert float(rows[0].loc_lat) == 31.77 and rows[1].loc_lat is None
    assert out.schema["loc_lat"].metadata["geographic_role"] == "LATITUDE"
    assert out.schema["location_country_name"].metadata["geographic_role"] == "COUNTRY"
    assert dict(out.dtypes)["title"] == "string"


def test_news_events_cast(spark):
    from riskloom.plans import events

    # Made-up coded events.
    df = spark.createDataFrame(
        [("2024-05-01", "14", "141", "3", "12.5", "-8.25", "FR")],
        "date string, action_cameo_code_level_0 string, action_full_cameo_code string, event_count string, "
        "loc_lat string, loc_lon string, `location_country_sub-region` string",
    )
    row = events.news_events(df).first()
    assert row.action_full_cameo_code == 141 and row.event_count == 3 and row.loc_lon == -8.25
    assert str(row.date) == "2024-05-01 00:00:00"
