"""Geopolitical event tables: typed coordinates, codes and counts, with map roles.

Both event feeds arrive as text.  The jobs cast the numeric fields (values
that do not fit become NULL) and record geographic roles in column metadata
so map tools can place countries and coordinates; no value changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTRY, LATITUDE, LONGITUDE = "COUNTRY", "LATITUDE", "LONGITUDE"

# Geographic events: coordinate columns (cast to decimals) and their roles.
GEO_COORDINATES = {"loc_lat": LATITUDE, "loc_lon": LONGITUDE, "loc_lat_1": LATITUDE, "loc_lon_1": LONGITUDE}
# Geographic events: columns naming a country, region or sub-region.
GEO_COUNTRY_COLUMNS = (
    "location_country", "location_country_name", "subject_country_region", "object_country",
    "object_country_name", "object_country_region", "subject_country", "subject_country_name",
    "location_country_sub_region", "subject_country_sub_region", "location_country_region",
    "object_country_sub_region", "location_country_1", "object_country_1", "subject_country_1",
    "location_country_region_1", "location_country_sub_region_1", "location_country_name_1",
    "subject_country_region_1", "subject_country_sub_region_1", "subject_country_name_1",
    "object_country_region_1", "object_country_sub_region_1", "object_country_name_1",
)

# Coded news events: integer codes and counts, float coordinates, country roles.
NEWS_EVENT_INTEGERS = (
    "action_cameo_code_level_0", "action_full_cameo_code", "CAMEO_Code_Level_0", "cluster_all", "event_count",
)
NEWS_EVENT_COORDINATES = {"loc_lat": LATITUDE, "loc_lon": LONGITUDE}
NEWS_EVENT_COUNTRY_COLUMNS = (
    "location_country", "object_country", "subject_country", "location_country_region",
    "location_country_sub-region", "location_country_name", "subject_country_region",
    "subject_country_sub-region", "subject_country_name", "object_country_region",
    "object_country_sub-region", "object_country_name", "country_name",
)


def _tag(df: DataFrame, roles: dict[str, str]) -> DataFrame:
    for name, role in roles.items():
        if name in df.columns:
            df = df.withMetadata(name, {"geographic_role": role})
    return df


def geo_events(raw: DataFrame) -> DataFrame:
    """Geographic events: all text kept, four coordinates as decimals, 28 roles."""
    typed = raw.withColumns(
        {c: F.col(f"`{c}`").try_cast("decimal(18,6)") for c in GEO_COORDINATES if c in raw.columns}
    )
    roles = dict(GEO_COORDINATES) | {c: COUNTRY for c in GEO_COUNTRY_COLUMNS}
    return _tag(typed, roles)


def news_events(raw: DataFrame) -> DataFrame:
    """Coded news events: typed date, codes, counts and coordinates, country roles."""
    casts = {c: F.col(f"`{c}`").try_cast("long") for c in NEWS_EVENT_INTEGERS if c in raw.columns}
    casts |= {c: F.col(f"`{c}`").try_cast("double") for c in NEWS_EVENT_COORDINATES if c in raw.columns}
    if "date" in raw.columns:
        casts["date"] = F.try_to_timestamp(F.col("date"), F.lit("yyyy-MM-dd"))
    roles = dict(NEWS_EVENT_COORDINATES) | {c: COUNTRY for c in NEWS_EVENT_COUNTRY_COLUMNS}
    return _tag(raw.withColumns(casts), roles)


def geo_events_table(spark: SparkSession, root: str) -> DataFrame:
    """:func:`geo_events` of the coded event feed."""
    return geo_events(spark.read.parquet(f"{root}/event_records.parquet"))


def news_events_table(spark: SparkSession, root: str) -> DataFrame:
    """:func:`news_events` of the coded event feed."""
    return news_events(spark.read.parquet(f"{root}/event_records.parquet"))
