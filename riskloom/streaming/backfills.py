"""Daily score histories over a date range, replaced day by day.

Each history is computed in one Spark job for the whole range (see
:mod:`riskloom.operators.rolling`), not one job per day.  Writing with
:func:`riskloom.sources.snapshots.publish_days` replaces the days present in
the result, so rerunning a day, or a range, never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.plans.news import digital_news_score_backfill, news_score_backfill
from riskloom.plans.shipping import shipping_score_backfill

__all__ = [
    "news_score_backfill",
    "digital_news_score_backfill",
    "shipping_score_backfill",
    "status_changes",
]


def status_changes(spark, root: str, start=None, end=None) -> DataFrame:
    """Days on which a commodity's news or shipping status changed.

    From the daily histories of both scores over [start, end] (the histories'
    defaults when omitted): one row per score, commodity and day whose status
    differs from the commodity's status on its previous day with a row
    (``previous_as_of`` shows gaps).  The first day of each series is not a
    change.  The window runs per score and commodity over days only.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from riskloom.plans import news as news_plans

    start = start or news_plans.DEFAULT_START
    end = end or news_plans.DEFAULT_END
    news_days = news_score_backfill(spark, root, start, end).select(
        F.lit("news_score").alias("score_name"), "commodity", "as_of", "score", "status_color"
    )
    ship_days = shipping_score_backfill(spark, root, start, end).select(
        F.lit("shipping_score").alias("score_name"),
        F.col("commodity_name").alias("commodity"),
        "as_of",
        F.col("percent_change").alias("score"),
        "status_color",
    )
    days = news_days.unionByName(ship_days)
    w = Window.partitionBy("score_name", "commodity").orderBy("as_of")
    with_prev = days.withColumns(
        {"previous_as_of": F.lag("as_of").over(w), "previous_status": F.lag("status_color").over(w)}
    )
    changed = F.col("previous_as_of").isNotNull() & ~F.col("previous_status").eqNullSafe(F.col("status_color"))
    return with_prev.where(changed).select(
        "score_name", "commodity", "as_of", "previous_as_of", "previous_status", "status_color", "score"
    )
