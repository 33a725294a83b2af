"""News jobs: unified story tables and the bad-news pressure scores.

Stories come from a historic archive and a tagged news wire (and, for the
mining score, a mining news feed).  A story is *bad* unless its tag is
exactly ``NEUTRAL`` (so an untagged story counts as bad).  The pressure
score compares the share of bad stories in the 30 days before ``as_of``
with the 30 days before that, weighted by how busy the commodity is
relative to the busiest one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import first_of, strict_parse
from riskloom.functions.periods import recent_and_prior
from riskloom.functions.scoring import band
from riskloom.functions.text import news_display_name, title_words
from riskloom.operators.rolling import sums_before_edges
from riskloom.operators.sequence import consecutive_ids, ordered_ids
from riskloom.session import configure_session
from riskloom.sources.feeds import read_feed

DEFAULT_AS_OF = dt.date(2025, 12, 31)
DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)
# Wire ids that are freight index codes, not commodities.
FREIGHT_WIRE_IDS = ("BAID", "BCTI")
# Ids of wire stories start above this base, clear of archive ids.
WIRE_ID_BASE = 900_000_000
LAST_DAYS, PRIOR_DAYS = 30, 60

PRESSURE_COLUMNS = [
    "commodity", "last_30_days_total", "last_30_days_bad_news", "last_30_days_bad_percent",
    "prior_30_days_total", "prior_30_days_bad_news", "prior_30_days_bad_percent",
    "bad_news_percent_change", "news_frequency_factor", "score",
]


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def news_display_names(spark: SparkSession, root: str) -> DataFrame:
    """Display name of every raw commodity slug used by the two news feeds."""
    configure_session(spark)
    archive = read_feed(spark, root, "news_archive").select(F.col("commodity").alias("raw_slug"))
    wire = read_feed(spark, root, "news_tagged").select(F.col("id").alias("raw_slug"))
    slugs = archive.unionByName(wire).distinct()
    return slugs.select("raw_slug", news_display_name("raw_slug").alias("display_name"))


def _wire_date(c: str) -> Column:
    return F.date_trunc("day", first_of(c, "d/M/yyyy H:m:s", "d/M/yyyy"))


def archive_stories(archive: DataFrame) -> DataFrame:
    """Archive stories with a strictly parsed day and conformed commodity."""
    return archive.where(F.col("date").isNotNull() & (F.col("date") != "")).select(
        "id", "title",
        strict_parse("date", "d/M/yyyy", label="news date").alias("date"),
        "description", "country", "category", "symbol", "url", "importance", "tag",
        "tag_confidence",
        news_display_name("commodity").alias("commodity"),
    )


def wire_stories(wire: DataFrame, *kept: str) -> DataFrame:
    """Wire stories about commodities (freight codes and untitled rows left out), with the columns ``kept`` as they are."""
    return wire.where(
        F.col("title").isNotNull() & ~F.col("id").isin(*FREIGHT_WIRE_IDS)
    ).select(
        "title",
        _wire_date("date").alias("date"),
        "description", "country",
        F.lit("Commodity").alias("category"),
        F.lit(None).cast("string").alias("symbol"),
        "url",
        F.round("importance").cast("long").alias("importance"),
        "tag",
        F.col("confidence").alias("tag_confidence"),
        news_display_name("id").alias("commodity"),
        F.col("date").alias("raw_date"),
        *kept,
    )


def news_feed(spark: SparkSession, root: str) -> DataFrame:
    """Archive and wire stories as one typed story table.

    Wire stories get ids above ``WIRE_ID_BASE`` (exactly base+1 .. base+k,
    in no particular order); their dates read ``d/M/yyyy H:m:s`` or
    ``d/M/yyyy`` and keep the day only.
    """
    configure_session(spark)
    archive = archive_stories(read_feed(spark, root, "news_archive"))
    wire = wire_stories(read_feed(spark, root, "news_tagged")).where(
        F.col("raw_date").isNotNull() & (F.col("raw_date") != "")
    ).drop("raw_date")
    wire = consecutive_ids(wire, "id", start=WIRE_ID_BASE + 1)
    return archive.unionByName(wire.select(*archive.columns))


def story_flags(spark: SparkSession, root: str) -> DataFrame:
    """(commodity, date, is_bad) of every dated story of the two news feeds."""
    archive = read_feed(spark, root, "news_archive").select(
        strict_parse("date", "d/M/yyyy", label="news date").cast("date").alias("date"),
        news_display_name("commodity").alias("commodity"),
        "tag",
    )
    wire = wire_stories(read_feed(spark, root, "news_tagged")).select(
        F.col("date").cast("date").alias("date"), "commodity", "tag"
    )
    return _flag(archive.unionByName(wire))


def mining_story_flags(spark: SparkSession, root: str) -> DataFrame:
    """(commodity, date, is_bad) of every titled, dated mining story."""
    mining = read_feed(spark, root, "mining_news").where(F.col("title").isNotNull())
    stories = mining.select(
        strict_parse("pub_date", "d/M/yyyy", label="mining news date").cast("date").alias("date"),
        title_words(F.replace(F.col("commodity"), F.lit("-"), F.lit(" "))).alias("commodity"),
        "tag",
    )
    return _flag(stories)


def is_bad(tag: str) -> Column:
    """1 for a story whose tag isn't exactly ``NEUTRAL``, else 0."""
    return F.when(F.col(tag) == "NEUTRAL", F.lit(0)).otherwise(F.lit(1)).cast("long")


def _flag(stories: DataFrame) -> DataFrame:
    return stories.where(F.col("date").isNotNull()).select("commodity", "date", is_bad("tag").alias("is_bad"))


def pressure_scores(counts: DataFrame, max_col: str = "max_news_count") -> DataFrame:
    """Score rows from per-commodity counts.

    ``counts`` holds ``n``/``bad`` (last 30 days), ``pn``/``pbad`` (prior 30
    days) and the busiest commodity's ``n`` in ``max_col``; other columns
    (such as ``as_of``) are carried in front.  Percentages, change and
    frequency feed the score unrounded and are shown rounded.  The
    multiplier's integer division truncates toward zero; NaN and
    division-by-zero results become NULL.
    """
    n, bad, pn, pbad, mx = (F.col(c) for c in ("n", "bad", "pn", "pbad", max_col))
    b = F.coalesce(F.try_divide(bad.cast("double"), n) * F.lit(100.0), F.lit(0.0))
    p = F.coalesce(F.try_divide(pbad.cast("double"), pn) * F.lit(100.0), F.lit(0.0))
    df = counts.withColumns({"__b": b, "__p": p})
    b, p = F.col("__b"), F.col("__p")
    change = F.when(p == 0, F.when(b > 0, F.lit(100.0)).otherwise(F.lit(0.0))).otherwise(
        (b - p) / p * F.lit(100.0)
    )
    df = df.withColumn("__c", change)
    freq = F.lit(0.1) + F.lit(0.9) * F.try_divide(F.log(n + F.lit(1)), F.log(mx + F.lit(1)))
    df = df.withColumn("__f", freq)
    m_den = mx - F.lit(3)
    quotient = F.when((m_den == 0) | (m_den == 1), F.lit(None).cast("long")).otherwise(
        F.expr(f"(n - 3) div ({max_col} - 3)")
    )
    mult = (
        F.when(n == 1, F.lit(0.3))
        .when(n == 2, F.lit(0.5))
        .otherwise(F.lit(0.6) + F.lit(0.4) * F.pow(quotient.cast("double"), F.lit(0.5)))
    )
    c_pos = F.when(F.col("__c") > 0, F.col("__c")).otherwise(F.lit(0.0))
    raw = (b * F.lit(0.6) + c_pos * F.lit(0.2) + F.lit(100.0) * F.col("__f") * F.lit(0.2)) * mult
    score = F.round(raw, 1)
    df = df.withColumn("score", F.when(F.isnan(score), F.lit(None)).otherwise(score))
    freq_out = F.round(F.col("__f"), 2)
    return df.select(
        *[c for c in counts.columns if c not in ("n", "bad", "pn", "pbad", max_col, "commodity")],
        F.col("commodity"),
        F.col("n").alias("last_30_days_total"),
        F.col("bad").alias("last_30_days_bad_news"),
        F.round(b, 1).alias("last_30_days_bad_percent"),
        F.col("pn").alias("prior_30_days_total"),
        F.col("pbad").alias("prior_30_days_bad_news"),
        F.round(p, 1).alias("prior_30_days_bad_percent"),
        F.round(F.col("__c"), 1).alias("bad_news_percent_change"),
        F.when(F.isnan(freq_out), F.lit(None)).otherwise(freq_out).alias("news_frequency_factor"),
        "score",
    )


def news_status(score: Column) -> Column:
    """Status of a pressure score; a NULL score is Green."""
    return band([(score > 80, "Red Node"), (score >= 60, "Red"), (score >= 30, "Yellow")], "Green")


def _period_counts(flags: DataFrame, as_of: dt.date) -> DataFrame:
    last, prior = recent_and_prior(F.col("date"), as_of, LAST_DAYS, PRIOR_DAYS)
    in_either = flags.where(last | prior)
    return in_either.groupBy("commodity").agg(
        F.count(F.when(last, 1)).alias("n"),
        F.coalesce(F.sum(F.when(last, F.col("is_bad"))), F.lit(0)).cast("long").alias("bad"),
        F.count(F.when(prior, 1)).alias("pn"),
        F.coalesce(F.sum(F.when(prior, F.col("is_bad"))), F.lit(0)).cast("long").alias("pbad"),
    )


def _with_max(counts: DataFrame, keys: list[str]) -> DataFrame:
    # The busiest commodity's count per day.  ``counts`` holds one row per
    # commodity (and day), so the window reads an aggregate bounded by the
    # number of commodities, not the stories.
    busiest = F.max("n").over(Window.partitionBy(*keys))
    return counts.withColumn("max_news_count", busiest)


def news_pressure(flags: DataFrame, as_of) -> DataFrame:
    """Pressure score rows (no status) of the stories in ``flags`` at ``as_of``."""
    counts = _period_counts(flags, _as_date(as_of))
    return pressure_scores(_with_max(counts, []))


def news_score(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bad-news pressure and status per commodity, full-joined to the crosswalk.

    The join is exact on the crosswalk's news name; crosswalk rows without
    news appear once with NULL scores, and a commodity named by several
    crosswalk rows repeats.
    """
    configure_session(spark)
    scored = news_pressure(story_flags(spark, root), as_of)
    scored = scored.withColumn("status_color", news_status(F.col("score")))
    crosswalk = read_feed(spark, root, "commodity_crosswalk").select(
        "sub_commodity", "mapped_commodity_name", "comtrade_hs_names", "comtrade_hs_codes",
        "te_news_commodity",
    )
    # Both sides are small (one row per commodity), so a plain full join.
    joined = scored.join(crosswalk, scored["commodity"] == crosswalk["te_news_commodity"], "full_outer")
    return joined.select(
        *PRESSURE_COLUMNS, "status_color", "sub_commodity", "mapped_commodity_name",
        "comtrade_hs_names", "comtrade_hs_codes", "te_news_commodity",
    )


def digital_news_score(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bad-news pressure per mining commodity (no status, no crosswalk)."""
    configure_session(spark)
    return news_pressure(mining_story_flags(spark, root), as_of).select(*PRESSURE_COLUMNS)


def pressure_history(flags: DataFrame, start, end) -> DataFrame:
    """Pressure score rows for every day ``as_of`` of [start, end].

    Daily counts per commodity are summed over each day's two windows with
    :func:`sums_before_edges`; a commodity with no story in either window of
    a day has no row for that day, and the busiest count is taken per day.
    """
    daily = flags.groupBy("commodity", "date").agg(
        F.count("*").alias("stories"), F.sum("is_bad").cast("long").alias("bad_stories")
    )
    sums = sums_before_edges(
        daily, ["commodity"], "date", ["stories", "bad_stories"],
        _as_date(start), _as_date(end), {"last": LAST_DAYS, "prior": PRIOR_DAYS},
    )
    counts = sums.select(
        "as_of",
        "commodity",
        (F.col("stories_total") - F.col("stories_before_last")).alias("n"),
        (F.col("bad_stories_total") - F.col("bad_stories_before_last")).alias("bad"),
        (F.col("stories_before_last") - F.col("stories_before_prior")).alias("pn"),
        (F.col("bad_stories_before_last") - F.col("bad_stories_before_prior")).alias("pbad"),
    ).where((F.col("n") > 0) | (F.col("pn") > 0))
    return pressure_scores(_with_max(counts, ["as_of"]))


def news_score_backfill(
    spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Daily history of the news score and status (before the crosswalk join)."""
    configure_session(spark)
    scored = pressure_history(story_flags(spark, root), start, end)
    return scored.withColumn("status_color", news_status(F.col("score")))


def digital_news_score_backfill(
    spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Daily history of the mining news score."""
    configure_session(spark)
    return pressure_history(mining_story_flags(spark, root), start, end)


def mining_news_history(spark: SparkSession, root: str) -> DataFrame:
    """Mining articles typed and numbered newest first by their raw date text.

    Ids run 1..N in descending code-point order of ``pub_date`` (NULL last);
    rows with equal text take consecutive ids in any order.
    """
    configure_session(spark)
    mining = read_feed(spark, root, "mining_news")
    numbered = ordered_ids(mining, F.col("pub_date"), "id")
    return numbered.select(
        "id", "title", "link", "description",
        strict_parse("pub_date", "d/M/yyyy", label="mining news date").alias("date"),
        "article_text", "commodity", "tag",
        F.col("confidence").alias("tag_confidence"),
    )
