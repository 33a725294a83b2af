"""Declared schemas of the raw feeds and a reader that enforces them.

Every feed is read with its declared column types, so a feed whose files
drift (a column turning from long to string, say) fails at the scan rather
than deep inside a score.  Reading with an explicit schema also lets the
Parquet scan prune columns and push filters without schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "price_history": _schema(
        ("symbol", S), ("date", S), ("open", D), ("high", D), ("low", D), ("close", D),
        ("commodity", S),
    ),
    "news_archive": _schema(
        ("id", L), ("title", S), ("date", S), ("description", S), ("country", S),
        ("category", S), ("symbol", S), ("url", S), ("importance", L), ("tag", S),
        ("tag_confidence", D), ("commodity", S),
    ),
    "news_tagged": _schema(
        ("id", S), ("title", S), ("date", S), ("description", S), ("country", S), ("url", S),
        ("importance", D), ("tag", S), ("confidence", D),
    ),
    "mining_news": _schema(
        ("title", S), ("link", S), ("description", S), ("pub_date", S), ("article_text", S),
        ("commodity", S), ("tag", S), ("confidence", D),
    ),
    "freight_indices": _schema(
        ("symbol", S), ("date", S), ("open", S), ("high", S), ("low", S), ("close", S),
        ("commodity", S),
    ),
    "tanker_rates": _schema(("route", S), ("date", S), ("price", D)),
    "customs_lines": _schema(
        ("year", S), ("month", S), ("category", S), ("customsitem_8_digits", S),
        ("customsitem_6_digits", S), ("customsitem_2_digits", S), ("quantity", D),
        ("quantity_measurementunitid", S), ("quantity_measurementunitname", S),
        ("origin_country", S), ("date", S), ("description", S), ("autonomytype", S),
        ("autonomytypeid", L), ("currencycode", S), ("customshouse", S),
        ("exempt_customsitem", S), ("generalcustomstax", S),
        ("governmentproceduretypeenglishname", S), ("governmentproceduretypename", S),
        ("istradeagreementwithquota", S), ("niscurrencyamount", S), ("purchasetax", S),
        ("termsofsale", S), ("tradeagreementname", S), ("vat", S),
    ),
    "trade_flows": _schema(
        ("typecode", S), ("freqcode", S), ("refperiodid", L), ("refyear", L), ("refmonth", L),
        ("period", S), ("reportercode", L), ("reporteriso", S), ("reporterdesc", S),
        ("flowcode", S), ("flowdesc", S), ("partnercode", L), ("partneriso", S),
        ("partnerdesc", S), ("partner2code", L), ("classificationcode", S), ("cmdcode", L),
        ("cmddesc", S), ("aggrlevel", L), ("isleaf", B), ("qtyunitcode", L),
        ("qtyunitabbr", S), ("qty", D), ("netwgt", D), ("grosswgt", D), ("fobvalue", D),
        ("primaryvalue", D), ("isreported", B), ("isaggregate", B), ("cmd_code", L),
    ),
    "trade_availability": _schema(
        ("datasetcode", L), ("typecode", S), ("freqcode", S), ("period", S),
        ("reportercode", L), ("reporteriso", S), ("reporterdesc", S),
        ("classificationcode", S), ("classificationsearchcode", S),
        ("isoriginalclassification", B), ("isextendedflowcode", B),
        ("isextendedpartnercode", B), ("isextendedpartner2code", B),
        ("isextendedcmdcode", B), ("isextendedcustomscode", B), ("isextendedmotcode", B),
        ("totalrecords", L), ("datasetchecksum", L), ("firstreleased", S),
        ("lastreleased", S), ("totalrecords_prev", L), ("prev_periods", L),
        ("totalrecords_normalized", D),
    ),
    "crop_balances": _schema(
        ("commodity_code", L), ("commodity_description", S), ("country_code", S),
        ("country_name", S), ("attribute_id", L), ("attribute_description", S),
        ("unit_id", L), ("unit_description", S), ("month", L), ("calendar_year", L),
        ("prev_month", L), ("prev_year", L), ("curr_date", S), ("prev_date", S),
        ("value", D), ("converted_value", D),
    ),
    "oil_balances": _schema(
        ("ref_area", S), ("date", S), ("energy_product", S), ("flow_breakdown", S),
        ("unit_measure", S), ("unit_description", S), ("obs_value", D),
        ("assessment_code", L),
    ),
    "spot_prices": _schema(("product", S), ("product_name", S), ("period", S), ("duoarea", S), ("value", D)),
    "price_forecasts": _schema(
        ("feed", S), ("symbol", S), ("name", S), ("date", S), ("unit", S), ("url", S), ("last", D), ("importance", L),
        *[
            column
            for k in range(1, 5)
            for column in ((f"forecast{k}", D), (f"forecastdate{k}", S), (f"forecast{k}_perc_change", D))
        ],
    ),
    "market_commentary": _schema(
        ("feed", S), ("forecast_extracted", S), ("commodities", S), ("summaries", S), ("prompts", S),
        ("claude_answer", S), ("reason_type", S), ("reasons", S), ("countries", S), ("source", S), ("change_type", S),
    ),
    "commodity_crosswalk": _schema(
        ("sub_commodity", S), ("mapped_commodity_name", S), ("comtrade_hs_names", S),
        ("comtrade_hs_codes", L), ("te_news_commodity", S), ("te_commodity_history", S),
        ("usda_psd_commodity", S), ("usda_psd_sub_commodity", S),
    ),
}


def feed_path(root: str, name: str) -> str:
    """Location of feed ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(root, name))
