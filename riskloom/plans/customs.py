"""Customs jobs: labelled import declarations and the imports score.

A declaration's commodity is its goods category's alias when the category
has one, else the commodity its 8-digit tariff code maps to.  Codes are
matched as exact text, so a code that lost its leading zero, or carries
blanks, does not match.  The two code maps (one for the score, one for the
detail table) are fixed parameters shipped as CSV files.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.scoring import band
from riskloom.operators.grids import fill_from_periods
from riskloom.operators.tables import read_resource_csv, small_dimension
from riskloom.operators.windows import trailing_mean
from riskloom.session import configure_session
from riskloom.sources.feeds import read_feed

# Goods categories of the declarations -> monitored commodity.
CATEGORY_ALIASES: dict[str, str] = {
    "sunflower": "Sunflower Oil",
    "other vegetable oils": "Other Vegetable Oils",
    "barley": "Barley",
    "buckwheat": "Buckwheat",
    "cereals": "Cereals",
    "corn": "Corn",
    "oats": "Oats",
    "pasta": "Pasta",
    "potato": "Potato",
    "rapeseed": "Rapeseed",
    "rice": "Rice",
    "sugar": "Sugar",
    "tuna": "Tuna",
    "wheat": "Wheat",
    "brent": "Brent",
    "crude_oil_wti": "Crude Oil (WTI)",
    "baby formula": "Baby Formula",
}

# Commodities the imports score reports on, with zero-filled months.
IMPORT_UNIVERSE: tuple[str, ...] = (
    "Rice", "Canola", "Soybeans", "Sugar", "Wheat", "Brent", "Crude Oil (WTI)", "Gasoline",
    "LPG", "Diesel", "Jet Fuel", "Barley", "Corn", "Oats", "Rapeseed", "Sunflower Oil",
    "Steel", "Cement", "Concrete", "Urea", "Bitumen", "Iron", "Pasta",
    "Other Vegetable Oils", "Buckwheat", "Cereals", "Potato", "Tuna", "Baby Formula",
    "Beans", "Chickpeas", "Lentils", "Peas", "Cow Peas", "Broad beans", "Pigeon peas",
    "Other Legumes", "Corn Oil", "Palm Oil", "DDG/DDGS", "Feed Flours", "Rye", "Sorghum",
    "Yeast", "Couscous", "Bulgur",
)

BASELINE_MONTHS = 12
MIN_BASELINE = 100_000


@cache
def import_code_map() -> tuple[tuple[str, str], ...]:
    """The imports score's 8-digit code -> commodity map (256 rows)."""
    return tuple(read_resource_csv("import_code_commodities.csv"))


@cache
def customs_code_map() -> tuple[tuple[str, str], ...]:
    """The detail table's own 8-digit code -> commodity map (some codes twice)."""
    return tuple(read_resource_csv("customs_code_commodities.csv"))


@cache
def country_names() -> tuple[tuple[str, str], ...]:
    """Two-letter country code -> English name."""
    return tuple(read_resource_csv("country_names.csv"))


def category_alias(category: Column) -> Column:
    """Monitored commodity of a goods category (exact text), else NULL."""
    chain = None
    for raw, name in CATEGORY_ALIASES.items():
        chain = (F.when if chain is None else chain.when)(category == F.lit(raw), F.lit(name))
    return chain


def label_lines(
    spark: SparkSession, customs: DataFrame, code_map: tuple[tuple[str, str], ...]
) -> DataFrame:
    """Every declaration plus ``commodity`` (alias, else code map, else NULL).

    The code map is a fixed parameter and is broadcast; a code listed k
    times repeats its declaration k times.
    """
    codes = small_dimension(spark, code_map, "__code string, __code_commodity string")
    joined = customs.join(codes, customs["customsitem_8_digits"] == codes["__code"], "left")
    return joined.withColumn(
        "commodity", F.coalesce(category_alias(F.col("category")), F.col("__code_commodity"))
    ).drop("__code", "__code_commodity")


def customs_commodity_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each declaration labelled with the commodity the imports score assigns."""
    configure_session(spark)
    return label_lines(spark, read_feed(spark, root, "customs_lines"), import_code_map())


def customs_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every declaration with a month date, a commodity and the origin country's name."""
    configure_session(spark)
    customs = read_feed(spark, root, "customs_lines")
    labelled = label_lines(spark, customs, customs_code_map())
    names = small_dimension(spark, country_names(), "__cc string, __country string")
    with_country = labelled.join(names, labelled["origin_country"] == names["__cc"], "left")
    report_date = F.try_to_timestamp(
        F.concat_ws("-", F.col("year"), F.col("month"), F.lit("1")), F.lit("yyyy-M-d")
    )
    return with_country.select(
        *customs.columns,
        report_date.alias("report_date"),
        "commodity",
        F.coalesce(F.col("__country"), F.col("origin_country")).alias("country"),
    )


def imports_status(score: Column, baseline: Column) -> Column:
    """Status of an imports score; small baselines suppress a zero score."""
    return band(
        [
            ((score == 0) & (baseline < MIN_BASELINE), None),
            (score <= -80, "Red Node"),
            (score <= -20, "Red"),
            (score <= 0, "Yellow"),
        ],
        "Green",
    )


def monthly_imports(spark: SparkSession, root: str) -> DataFrame:
    """``commodity, year, month, quantity``: imports on the grid of monitored commodities and declared months.

    The grid is every monitored commodity times every month present in the
    declarations, zero-filled.
    """
    customs = read_feed(spark, root, "customs_lines")
    labelled = label_lines(
        spark, customs.select("year", "month", "category", "customsitem_8_digits", "quantity"),
        import_code_map(),
    )
    # One pass over the declarations: sums per commodity and month, with
    # unclassified rows kept as a NULL commodity so every month is present.
    per_month = labelled.groupBy("commodity", "year", "month").agg(F.sum("quantity").alias("total_quantity"))
    grid = fill_from_periods(per_month, ["year", "month"], "commodity", IMPORT_UNIVERSE, ["total_quantity"])
    return grid.select(
        "commodity",
        F.col("year").cast("long").alias("year"),
        F.col("month").cast("long").alias("month"),
        F.coalesce(F.col("total_quantity"), F.lit(0.0)).alias("quantity"),
    )


def imports_score(spark: SparkSession, root: str) -> DataFrame:
    """Monthly import quantity per commodity against its previous 12 months.

    The baseline is the mean of up to 12 earlier months of
    :func:`monthly_imports`; the first month has none and is left out.
    ``month_number`` 1 is the latest month.
    """
    configure_session(spark)
    filled = monthly_imports(spark, root)
    baseline = trailing_mean(
        F.col("quantity"), ["commodity"], [F.col("year"), F.col("month")], BASELINE_MONTHS
    )
    with_base = filled.withColumn("baseline", baseline).where(F.col("baseline").isNotNull())
    score = F.when(
        F.col("baseline") >= MIN_BASELINE,
        (F.col("quantity") - F.col("baseline")) * F.lit(100.0) / F.col("baseline"),
    ).otherwise(F.lit(0.0))
    scored = with_base.select(
        "year", "month", "commodity",
        F.round("quantity").cast("long").alias("current_month_quantity"),
        F.round("baseline").cast("long").alias("avg_previous_12_months_quantity"),
        score.alias("imports_score"),
    )
    # The output is bounded by the grid (universe x months), so the month
    # rank is one small window rather than a join back from distinct months.
    ranked = scored.withColumn(
        "month_number",
        F.dense_rank().over(Window.orderBy(F.col("year").desc(), F.col("month").desc())).cast("long"),
    )
    return ranked.select(
        "year", "month", "month_number", "commodity", "current_month_quantity",
        "avg_previous_12_months_quantity", "imports_score",
        imports_status(F.col("imports_score"), F.col("avg_previous_12_months_quantity")).alias(
            "status_color"
        ),
    )
