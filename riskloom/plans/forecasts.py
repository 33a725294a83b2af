"""Forecast and commentary tables: horizons to rows, dated summaries, index joins.

Forecast feeds are wide: each quote carries four horizons, each a value, a
percent change and a date.  They are turned into four rows per quote with
one ``inline`` generator (one scan), not a union of four scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import first_of, strict_parse
from riskloom.functions.text import display_name
from riskloom.session import configure_session
from riskloom.sources.feeds import read_feed

HORIZONS = (1, 2, 3, 4)
QUOTE_COLUMNS = ("symbol", "name", "last", "unit", "url", "importance")
# Commentary slugs with non-title-case display names.
SUMMARY_NAME_EXCEPTIONS = {"lpg": "LPG", "crb": "CRB Index", "rapeseed oil": "Rapeseed", "brent crude oil": "Brent"}
DIGITAL_SUMMARY_EXCEPTIONS = {"lpg": "LPG"}
# Freight commentary slug -> index display name; other slugs pass through.
INDEX_DISPLAY_NAMES = {
    "baltic": "Baltic Dry",
    "containerized-freight-index": "Containerized Freight Index",
    "crb": "CRB Index",
}


def horizons_to_rows(
    wide: DataFrame, with_change: bool = True, parse_dates: bool = True, name_as: str | None = "Commodity"
) -> DataFrame:
    """Four rows per quote: ``forecast_type``, value, change and date per horizon.

    Dates parse strictly as ``d/M/yyyy`` when ``parse_dates``; otherwise the
    text is kept.  NULL horizons are kept as rows.
    """
    fields = []
    for h in HORIZONS:
        date = F.col(f"forecastdate{h}")
        if parse_dates:
            date = strict_parse(date, "d/M/yyyy", label="forecast date")
        parts = [F.lit(f"forecast{h}").alias("forecast_type"), F.col(f"forecast{h}").alias("forecast_value")]
        if with_change:
            parts.append(F.col(f"forecast{h}_perc_change").alias("forecast_change"))
        parts.append(date.alias("forecast_date"))
        fields.append(F.struct(*parts))
    rows = wide.select(*QUOTE_COLUMNS, F.inline(F.array(*fields)))
    return rows.withColumnRenamed("name", name_as) if name_as else rows


def commodity_forecast(wide: DataFrame) -> DataFrame:
    """Commodity price forecasts as rows, dates parsed."""
    return horizons_to_rows(wide, name_as="Commodity")


def shipping_forecast(wide: DataFrame) -> DataFrame:
    """Freight index forecasts as rows, dates parsed."""
    return horizons_to_rows(wide, name_as="Index")


def digital_forecast(wide: DataFrame) -> DataFrame:
    """Digital commodity forecasts as rows, dates kept as text."""
    return horizons_to_rows(wide, parse_dates=False, name_as="Commodity")


def digital_forecast_values(wide: DataFrame) -> DataFrame:
    """Digital forecasts as rows of value and date, without the change column."""
    return horizons_to_rows(wide, with_change=False, parse_dates=False, name_as=None)


def commodity_summary(overviews: DataFrame) -> DataFrame:
    """Dated analyst opinions per commodity; only two/two/four-digit dates count."""
    trimmed = F.trim(F.col("date"))
    valid = overviews.where(
        F.col("opinion").isNotNull()
        & F.col("date").isNotNull()
        & trimmed.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    )
    return valid.select(
        first_of(trimmed, "d/M/yyyy").cast("date").alias("forecast_extracted"),
        display_name("id", SUMMARY_NAME_EXCEPTIONS).alias("Commodity"),
        "reason_type",
        F.col("opinion").alias("summaries"),
        "countries",
    )


def digital_summary(raw: DataFrame) -> DataFrame:
    """Dated digital commodity summaries with a six-layout date fallback."""
    text = F.col("forecast_extracted")
    day = F.coalesce(
        first_of(text, "yyyy-M-d", "d/M/yyyy", "M/d/yyyy", "d/M/yyyy H:m:s", "yyyy-M-d H:m:s"),
        F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), text.try_cast("timestamp")),
    )
    return raw.select(
        day.cast("date").alias("forecast_extracted"),
        display_name("commodities", DIGITAL_SUMMARY_EXCEPTIONS).alias("Commodity"),
        "reason_type",
        F.col("reasons").alias("summaries"),
        "countries",
    )


def index_display_name(slug: Column) -> Column:
    """Display name of a freight commentary slug."""
    chain = None
    for raw, name in INDEX_DISPLAY_NAMES.items():
        chain = (F.when if chain is None else chain.when)(slug == F.lit(raw), F.lit(name))
    return chain.otherwise(slug)


def shipping_summary(raw: DataFrame) -> DataFrame:
    """Freight commentary rows with index slugs given display names."""
    return raw.withColumn("Index", index_display_name(F.col("commodities")))


def shipping_indices(index_quotes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Freight forecasts full-joined to freight commentary on index name.

    Both sides are small (one row per index or comment), so a plain full
    outer join is used.
    """
    commentary = shipping_summary(summaries).withColumn(
        "forecast_extracted", first_of("forecast_extracted", "yyyy-M-d")
    )
    return index_quotes.join(commentary, index_quotes["name"] == commentary["Index"], "full_outer")


def crop_outlook(raw: DataFrame) -> DataFrame:
    """Crop outlook commentary with its report date parsed strictly."""
    return raw.withColumn("Date", strict_parse("report_date", "d/M/yyyy", label="report date"))


def transport_types(usage: DataFrame) -> DataFrame:
    """Commodity by freight index usage table, every column as text."""
    return usage.select(*[F.col(c).cast("string") for c in usage.columns])


def _part(spark: SparkSession, root: str, table: str, feed: str) -> DataFrame:
    """The rows of one feed in a table that several feeds share."""
    configure_session(spark)
    return read_feed(spark, root, table).where(F.col("feed") == feed).drop("feed")


def commodity_forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """:func:`commodity_forecast` of the published quotes."""
    return commodity_forecast(_part(spark, root, "price_forecasts", "commodity"))


def shipping_forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """:func:`shipping_forecast` of the latest freight quotes."""
    return shipping_forecast(_part(spark, root, "price_forecasts", "freight"))


def digital_forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """:func:`digital_forecast` of the published quotes."""
    return digital_forecast(_part(spark, root, "price_forecasts", "digital"))


def digital_forecast_values_table(spark: SparkSession, root: str) -> DataFrame:
    """:func:`digital_forecast_values` of the published quotes."""
    return digital_forecast_values(_part(spark, root, "price_forecasts", "digital"))


def commodity_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """:func:`commodity_summary` of the analysts' commentary."""
    notes = _part(spark, root, "market_commentary", "commodity")
    return commodity_summary(
        notes.select(
            F.col("commodities").alias("id"), F.col("forecast_extracted").alias("date"), "reason_type",
            F.col("summaries").alias("opinion"), "countries",
        )
    )


def digital_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """:func:`digital_summary` of the mining commentary."""
    return digital_summary(_part(spark, root, "market_commentary", "digital"))


def shipping_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """:func:`shipping_summary` of the freight commentary."""
    return shipping_summary(_part(spark, root, "market_commentary", "freight"))


def shipping_indices_table(spark: SparkSession, root: str) -> DataFrame:
    """:func:`shipping_indices` of the latest freight quotes and the freight commentary."""
    notes = _part(spark, root, "market_commentary", "freight")
    return shipping_indices(_part(spark, root, "price_forecasts", "freight"), notes)


def crop_outlook_table(spark: SparkSession, root: str) -> DataFrame:
    """:func:`crop_outlook` of the crop commentary."""
    return crop_outlook(_part(spark, root, "market_commentary", "crop").withColumnRenamed("forecast_extracted", "report_date"))
