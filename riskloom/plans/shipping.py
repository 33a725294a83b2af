"""Freight jobs: typed freight history, index momentum and the shipping score.

Four freight indices are tracked: dirty and clean tanker assessments, the
dry bulk index and container freight.  Each index is min-max normalised over
its whole history; momentum is the percent change of the mean normalised
level in the 7 days before ``as_of`` against the 7 days before that.  Each
commodity blends the four momenta with fixed weights; rising freight is bad,
so the score is the negated blend.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import strict_parse
from riskloom.functions.periods import recent_and_prior
from riskloom.functions.scoring import band
from riskloom.functions.text import clean_number
from riskloom.operators.rolling import sums_before_edges
from riskloom.session import configure_session
from riskloom.sources.feeds import read_feed

DEFAULT_AS_OF = dt.date(2025, 12, 31)
DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)
LAST_DAYS, PRIOR_DAYS = 7, 14

# tanker route -> (symbol, commodity) in the freight history
TANKER_ROUTES = {"dirty": ("BAID", "Baltic Dirty Tanker"), "clean": ("BCTI", "Baltic Clean Tanker")}
# index family of the freight quotes -> tracked index name
QUOTE_FAMILIES = {"baltic": "baltic_dry_index", "contain": "containerized_freight"}
TANKER_INDEX = {"dirty": "baltic_dirty_tanker", "clean": "baltic_clean_tanker"}
INDEX_NAMES = ("baltic_dirty_tanker", "baltic_clean_tanker", "baltic_dry_index", "containerized_freight")

# Commodity weights of the four indices, in INDEX_NAMES order:
# (commodity, dirty tanker, clean tanker, dry bulk, container)
FREIGHT_WEIGHTS: tuple[tuple[str, float, float, float, float], ...] = (
    ("Canola", 0.0, 0.0, 0.2, 0.8),
    ("Corn", 0.0, 0.0, 0.8, 0.2),
    ("Rapeseed", 0.0, 0.0, 0.6, 0.4),
    ("Rice", 0.0, 0.0, 0.5, 0.5),
    ("Soybeans", 0.0, 0.0, 0.7, 0.3),
    ("Sugar", 0.0, 0.0, 0.4, 0.6),
    ("Sunflower Oil", 0.0, 0.3, 0.0, 0.7),
    ("Wheat", 0.0, 0.0, 0.8, 0.2),
    ("Barley", 0.0, 0.0, 0.75, 0.25),
    ("Oat", 0.0, 0.0, 0.7, 0.3),
    ("Brent", 0.7, 0.3, 0.0, 0.0),
    ("Crude Oil", 0.8, 0.2, 0.0, 0.0),
    ("Gasoline", 0.2, 0.8, 0.0, 0.0),
    ("LPG", 0.1, 0.6, 0.0, 0.3),
    ("Diesel", 0.2, 0.8, 0.0, 0.0),
    ("Jet Fuel", 0.1, 0.9, 0.0, 0.0),
    ("Cobalt", 0.0, 0.0, 0.2, 0.8),
    ("Gallium", 0.0, 0.0, 0.0, 1.0),
    ("Lithium", 0.0, 0.0, 0.2, 0.8),
    ("Nickel", 0.0, 0.0, 0.5, 0.5),
    ("Urea", 0.0, 0.0, 0.7, 0.3),
    ("Bitumen", 0.9, 0.1, 0.0, 0.0),
    ("Cement", 0.0, 0.0, 0.7, 0.3),
    ("Concrete", 0.0, 0.0, 1.0, 0.0),
    ("Steel", 0.0, 0.0, 0.5, 0.5),
    ("Iron Ore", 0.0, 0.0, 0.9, 0.1),
)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _strict_day(c: str) -> Column:
    return strict_parse(c, "d/M/yyyy", label="freight date")


def shipping_history(spark: SparkSession, root: str) -> DataFrame:
    """Tanker assessments and freight quotes as one typed daily table.

    Tanker prices become high = low = close with a NULL open; quote prices
    lose their thousands separators.  Dates parse strictly.
    """
    configure_session(spark)
    tankers = read_feed(spark, root, "tanker_rates").where(F.col("route").isin(*TANKER_ROUTES))
    symbol = F.when(F.col("route") == "dirty", F.lit(TANKER_ROUTES["dirty"][0])).otherwise(
        F.lit(TANKER_ROUTES["clean"][0])
    )
    commodity = F.when(F.col("route") == "dirty", F.lit(TANKER_ROUTES["dirty"][1])).otherwise(
        F.lit(TANKER_ROUTES["clean"][1])
    )
    tanker_rows = tankers.select(
        symbol.alias("symbol"),
        _strict_day("date").alias("date"),
        F.lit(None).cast("double").alias("open"),
        F.col("price").alias("high"),
        F.col("price").alias("low"),
        F.col("price").alias("close"),
        commodity.alias("commodity"),
    )
    quotes = read_feed(spark, root, "freight_indices").select(
        "symbol",
        _strict_day("date").alias("date"),
        clean_number("open").alias("open"),
        clean_number("high").alias("high"),
        clean_number("low").alias("low"),
        clean_number("close").alias("close"),
        "commodity",
    )
    return tanker_rows.unionByName(quotes).orderBy(
        F.col("date").desc_nulls_last(), F.col("symbol").asc_nulls_last()
    )


def index_levels(spark: SparkSession, root: str) -> DataFrame:
    """(index_name, date, level) of every quote with a value."""
    tankers = read_feed(spark, root, "tanker_rates").where(F.col("route").isin(*TANKER_INDEX))
    index_of_route = F.when(F.col("route") == "dirty", F.lit(TANKER_INDEX["dirty"])).otherwise(
        F.lit(TANKER_INDEX["clean"])
    )
    tanker_levels = tankers.select(
        index_of_route.alias("index_name"),
        _strict_day("date").cast("date").alias("date"),
        F.col("price").alias("level"),
    )
    quotes = read_feed(spark, root, "freight_indices").where(F.col("commodity").isin(*QUOTE_FAMILIES))
    family = F.when(F.col("commodity") == "baltic", F.lit(QUOTE_FAMILIES["baltic"])).otherwise(
        F.lit(QUOTE_FAMILIES["contain"])
    )
    quote_levels = quotes.select(
        family.alias("index_name"),
        _strict_day("date").cast("date").alias("date"),
        F.coalesce(clean_number("open"), clean_number("close")).alias("level"),
    )
    return tanker_levels.unionByName(quote_levels).where(F.col("level").isNotNull())


def index_days(spark: SparkSession, root: str) -> DataFrame:
    """Per index and day: the sum and count of normalised levels.

    Levels are min-max normalised over the index's whole history (NULL
    dates included); an index whose level never moves has no normalised
    values.  Quotes are first reduced to one row per index and day (sum,
    count, min, max), so the bounds come from a window over days, not over
    quotes, and the feeds are read once.  The normalised sum of a day is
    ``(sum - count * lo) / (hi - lo)``, and exactly 0 or the count on days
    that never leave a bound, where rounding would leave a trace.
    """
    daily = index_levels(spark, root).groupBy("index_name", "date").agg(
        F.sum("level").alias("__sum"),
        F.count("level").alias("__n"),
        F.min("level").alias("__lo"),
        F.max("level").alias("__hi"),
    )
    whole = Window.partitionBy("index_name")
    bounded = daily.withColumns({"lo": F.min("__lo").over(whole), "hi": F.max("__hi").over(whole)})
    span = F.col("hi") - F.col("lo")
    count = F.col("__n").cast("double")
    norm = (F.col("__sum") - count * F.col("lo")) / span
    norm = (
        F.when(F.col("__hi") == F.col("lo"), F.lit(0.0))
        .when(F.col("__lo") == F.col("hi"), count)
        .otherwise(F.least(F.greatest(norm, F.lit(0.0)), count))
    )
    return bounded.select(
        "index_name",
        "date",
        F.when((span != 0) & (F.col("__n") > 0), norm).alias("norm_sum"),
        F.when(span != 0, F.col("__n")).otherwise(F.lit(0)).cast("long").alias("norm_count"),
    )


def _momentum(last: Column, prior: Column) -> Column:
    return F.when(prior != 0, (last - prior) / prior * F.lit(100.0))


def freight_momentum(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per index: mean normalised level in the last 7 and prior 7 days, and momentum."""
    configure_session(spark)
    as_of = _as_date(as_of)
    last, prior = recent_and_prior(F.col("date"), as_of, LAST_DAYS, PRIOR_DAYS)
    days = index_days(spark, root).where(last | prior)

    def mean(window: Column) -> Column:
        count = F.sum(F.when(window, F.col("norm_count")))
        return F.when(count > 0, F.sum(F.when(window, F.col("norm_sum"))) / count)

    means = days.groupBy("index_name").agg(
        mean(last).alias("last_7_norm_avg"), mean(prior).alias("prior_7_norm_avg")
    )
    return means.withColumn(
        "momentum", _momentum(F.col("last_7_norm_avg"), F.col("prior_7_norm_avg"))
    )


def _weights_struct() -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("commodity_name"),
                *[F.lit(float(w)).alias(f"w_{i}") for i, w in enumerate(ws)],
            )
            for name, *ws in FREIGHT_WEIGHTS
        ]
    )


def blend_scores(momenta: DataFrame, keys: list[str]) -> DataFrame:
    """One row per weighted commodity (per key) from pivoted index momenta.

    ``momenta`` has one row per key with a ``m_<index>`` column per index.
    The fixed weight table is attached by a generator (26 rows per key), not
    a join.  Missing momentum counts as 0.
    """
    exploded = momenta.withColumn("__w", F.explode(_weights_struct()))
    blend = None
    for i, name in enumerate(INDEX_NAMES):
        term = F.coalesce(F.col(f"m_{name}"), F.lit(0.0)) * F.col(f"__w.w_{i}")
        blend = term if blend is None else blend + term
    negated = blend * F.lit(-1.0)
    out = exploded.select(
        *keys,
        F.col("__w.commodity_name").alias("commodity_name"),
        (F.lit(1.0) + negated / F.lit(100.0)).alias("last_7_avg_score"),
        F.lit(1.0).alias("prior_7_avg_score"),
        negated.alias("score_change"),
        negated.alias("percent_change"),
    )
    pc = F.col("percent_change")
    return out.withColumn(
        "status_color",
        band([(pc < -20, "Red Node"), (pc < -8, "Red"), (pc <= 0, "Yellow")], "Green"),
    )


def _pivot(df: DataFrame, keys: list[str]) -> DataFrame:
    aggs = [
        F.max(F.when(F.col("index_name") == name, F.col("momentum"))).alias(f"m_{name}")
        for name in INDEX_NAMES
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def shipping_score(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Freight momentum blended per commodity, with a status (26 rows)."""
    momentum = freight_momentum(spark, root, as_of)
    return blend_scores(_pivot(momentum, []), [])


def shipping_score_backfill(
    spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Daily history of the shipping score: 26 rows for every day of [start, end].

    Normalisation spans each index's whole history, as in the daily score.
    """
    configure_session(spark)
    start, end = _as_date(start), _as_date(end)
    daily = index_days(spark, root)
    sums = sums_before_edges(
        daily, ["index_name"], "date", ["norm_sum", "norm_count"], start, end,
        {"last": LAST_DAYS, "prior": PRIOR_DAYS},
    )
    last_n = F.col("norm_count_total") - F.col("norm_count_before_last")
    prior_n = F.col("norm_count_before_last") - F.col("norm_count_before_prior")
    last_mean = F.when(last_n > 0, (F.col("norm_sum_total") - F.col("norm_sum_before_last")) / last_n)
    prior_mean = F.when(
        prior_n > 0, (F.col("norm_sum_before_last") - F.col("norm_sum_before_prior")) / prior_n
    )
    momenta = sums.select("as_of", "index_name", _momentum(last_mean, prior_mean).alias("momentum"))
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("as_of")
    )
    pivoted = calendar.join(_pivot(momenta, ["as_of"]), "as_of", "left")
    return blend_scores(pivoted, ["as_of"])
