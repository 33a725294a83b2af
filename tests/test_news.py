"""News pressure: hand-computed formula cases, laws, and day histories."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from riskloom.functions.text import news_display_name
from riskloom.plans import news


def _score(n, bad, pn, pbad, mx):
    b = bad / n * 100 if n else 0.0
    p = pbad / pn * 100 if pn else 0.0
    c = (100.0 if b > 0 else 0.0) if p == 0 else (b - p) / p * 100
    f = 0.1 + 0.9 * math.log(n + 1) / math.log(mx + 1)
    if n == 1:
        m = 0.3
    elif n == 2:
        m = 0.5
    else:
        q = int((n - 3) / (mx - 3))
        m = 0.6 + 0.4 * math.sqrt(q)
    return round((b * 0.6 + max(c, 0) * 0.2 + 100 * f * 0.2) * m, 1)


def test_pressure_formula_hand_cases(spark):
    # Made-up counts: (commodity, n, bad, pn, pbad, M)
    rows = [
        ("a", 1, 1, 0, 0, 9), ("b", 2, 1, 2, 2, 9), ("c", 3, 3, 0, 0, 9),
        ("d", 9, 4, 3, 1, 9), ("e", 5, 0, 5, 5, 9),
    ]
    df = spark.createDataFrame(rows, "commodity string, n long, bad long, pn long, pbad long, max_news_count long")
    got = {r.commodity: r.score for r in news.pressure_scores(df).collect()}
    for c, n, bad, pn, pbad, mx in rows:
        assert got[c] == _score(n, bad, pn, pbad, mx), c


def test_pressure_degenerate_maxima_give_null(spark):
    # Made-up counts: M = 4 and M = 3 make the multiplier undefined for n >= 3.
    rows = [("x", 3, 1, 0, 0, 4), ("y", 3, 1, 0, 0, 3), ("z", 0, 0, 2, 1, 0)]
    df = spark.createDataFrame(rows, "commodity string, n long, bad long, pn long, pbad long, max_news_count long")
    out = {r.commodity: r for r in news.pressure_scores(df).collect()}
    assert out["x"].score is None and out["y"].score is None
    assert out["z"].score is None
    statuses = news.pressure_scores(df).withColumn("s", news.news_status(F.col("score")))
    assert {r.s for r in statuses.collect()} == {"Green"}


def test_display_names(spark):
    # Made-up slugs covering exceptions, case, hyphens and double blanks.
    rows = [("brent-crude-oil",), ("Iron-Ore",), ("iron ore",), ("crude oil",), ("LPG",),
            ("rare-earths",), ("a  b",), (None,), ("élan-vital",)]
    df = spark.createDataFrame(rows, "slug string")
    got = [r.n for r in df.select(news_display_name("slug").alias("n")).collect()]
    assert got == ["Brent", "Iron Ore", "Iron Ore", "Crude Oil", "LPG", "Rare Earths", "A  B", None, "Élan Vital"]
    # applying the rule to a display name returns it unchanged
    again = df.select(news_display_name(news_display_name("slug")).alias("n")).collect()
    assert [r.n for r in again] == got


def test_digital_news_score_laws(spark, sf001):
    df = news.digital_news_score(spark, sf001)
    assert df.where("last_30_days_bad_news > last_30_days_total").count() == 0
    busiest = df.orderBy(F.col("last_30_days_total").desc()).first()
    assert busiest.news_frequency_factor == 1.0


def test_backfill_day_equals_single_day(spark, sf001):
    days = ["2025-03-15", "2025-12-31"]
    hist = news.news_score_backfill(spark, sf001, days[0], days[1])
    for day in days:
        single = news.news_pressure(news.story_flags(spark, sf001), day).withColumn(
            "status_color", news.news_status(F.col("score"))
        )
        from_hist = hist.where(F.col("as_of") == F.lit(day).cast("date")).drop("as_of")
        assert sorted(map(tuple, single.collect())) == sorted(map(tuple, from_hist.collect()))


def test_mining_backfill_day_equals_single_day(spark, sf001):
    hist = news.digital_news_score_backfill(spark, sf001, "2025-12-01", "2025-12-31")
    single = news.digital_news_score(spark, sf001, "2025-12-20")
    day = hist.where(F.col("as_of") == F.lit("2025-12-20").cast("date")).drop("as_of")
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, day.collect()))


def test_news_feed_wire_ids_are_consecutive(spark, sf001):
    feed = news.news_feed(spark, sf001)
    wire = feed.where(F.col("id") > news.WIRE_ID_BASE)
    stats = wire.agg(F.min("id"), F.max("id"), F.count("*"), F.countDistinct("id")).first()
    assert stats[0] == news.WIRE_ID_BASE + 1
    assert stats[1] == news.WIRE_ID_BASE + stats[2] == news.WIRE_ID_BASE + stats[3]


def test_mining_history_ids_follow_date_text(spark, sf001):
    hist = news.mining_news_history(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/mining_news.parquet")
    assert hist.count() == raw.count()
    rows = hist.join(
        raw.select("link", "pub_date").distinct(), "link"
    ).select("id", "pub_date").collect()
    ordered = sorted(rows, key=lambda r: r.id)
    keys = [r.pub_date for r in ordered]
    non_null = [k for k in keys if k is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert keys[len(non_null):] == [None] * (len(keys) - len(non_null))
    assert [r.id for r in ordered] == list(range(1, len(ordered) + 1))


def test_news_score_keeps_crosswalk_rows(spark, sf001):
    df = news.news_score(spark, sf001)
    crosswalk = spark.read.parquet(f"{sf001}/commodity_crosswalk.parquet")
    assert df.where(F.col("te_news_commodity").isNotNull()).count() >= crosswalk.where(
        F.col("te_news_commodity").isNotNull()
    ).select("te_news_commodity").distinct().count()


def test_news_score_matches_sql(spark, sf001):
    from tests.compare import assert_same_rows, plan_sql

    df = news.news_score(spark, sf001, "2025-12-31")
    assert assert_same_rows(df, sf001, plan_sql("news_pressure_status.sql")) > 0


def test_display_names_match_sql(spark, sf001):
    from tests.compare import assert_same_rows, plan_sql

    assert assert_same_rows(news.news_display_names(spark, sf001), sf001, plan_sql("commodity_slug_names.sql")) > 0


def test_news_feed_matches_sql_apart_from_wire_ids(spark, sf001):
    from tests.compare import assert_same_rows, plan_sql

    feed = news.news_feed(spark, sf001)
    blanked = feed.withColumn(
        "id", F.when(F.col("id") > news.WIRE_ID_BASE, F.lit(None).cast("long")).otherwise(F.col("id"))
    )
    assert assert_same_rows(blanked, sf001, plan_sql("unified_stories.sql")) > 0


def test_mining_news_history_matches_sql(spark, sf001):
    from tests.compare import assert_same_rows, plan_sql

    df = news.digital_news_score_backfill(spark, sf001)
    assert assert_same_rows(df, sf001, plan_sql("daily_mining_news_pressure.sql")) > 0


def test_mining_history_columns_match_sql(spark, sf001):
    from tests.compare import assert_same_rows, plan_sql

    df = news.mining_news_history(spark, sf001).drop("id")
    assert assert_same_rows(df, sf001, plan_sql("typed_mining_articles.sql")) > 0


def test_display_name_laws_on_random_slugs(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up slugs: letters (some non-ASCII), hyphens and single blanks.  Letters
    # whose upper case is two letters (such as the German sharp s) are left out:
    # the rule itself turns them into a pair, so re-applying it is not a no-op.
    slug = st.text(alphabet=st.sampled_from(list("abcXYZéÉøÅ- ")), min_size=1, max_size=12)

    @settings(max_examples=40, deadline=None)
    @given(st.lists(slug, min_size=1, max_size=20))
    def check(slugs):
        df = spark.createDataFrame([(s,) for s in slugs], "s string")
        variants = df.select(
            "s",
            news_display_name("s").alias("n"),
            news_display_name(F.upper("s")).alias("n_upper"),
            news_display_name(F.replace(F.col("s"), F.lit("-"), F.lit(" "))).alias("n_blank"),
            news_display_name(news_display_name("s")).alias("n_twice"),
        ).collect()
        for r in variants:
            assert r.n == r.n_blank
            assert r.n_twice == r.n
            if r.s.upper().lower() == r.s.lower():
                assert r.n_upper == r.n

    check()
