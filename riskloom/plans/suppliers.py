"""How much of the world's trade depends on each country's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import configure_session, shared_folder
from riskloom.sources.feeds import read_feed
from riskloom.sources.snapshots import as_table

WORLD = 0
PASSED_ON = 0.85
STEPS_AT_ONCE = 5
TOLERANCE = 1e-6


def supply(flows: DataFrame) -> DataFrame:
    """``supplier, customer, value`` of trade between two countries: what either side reports, the greater of both."""
    exports, imports = F.col("flowcode") == "X", F.col("flowcode") == "M"
    sides = flows.where((exports | imports) & (F.col("partnercode") != WORLD) & (F.col("reportercode") != WORLD)).select(
        F.when(exports, F.col("reportercode")).otherwise(F.col("partnercode")).alias("supplier"),
        F.when(exports, F.col("partnercode")).otherwise(F.col("reportercode")).alias("customer"),
        "flowcode", "primaryvalue",
    )
    pairs = sides.where("supplier != customer").groupBy("supplier", "customer").agg(
        F.greatest(*(F.sum(F.when(F.col("flowcode") == side, F.col("primaryvalue"))) for side in "XM")).alias("value")
    )
    return pairs.where("value > 0")


def importance(countries: DataFrame, shares: DataFrame) -> DataFrame:
    """``countrycode, importance``, where each country passes its importance on to its suppliers by their ``share``.

    Importance solves I = a + 0.85 (sum of shares times the customers' I) with
    the same a for all countries, so it is iterated with a = 1 and scaled to a
    sum of 1 at the end.  After a few steps, one more scaling lets the
    countries' sum fit the equation, which leaves only quickly fading errors.
    Iteration ends when no country changes by more than ``TOLERANCE`` of its
    value in a step.
    """
    current = countries.select("countrycode", F.lit(1.0).alias("score"), F.lit(0.0).alias("before"))
    while True:
        for _ in range(STEPS_AT_ONCE):
            passed = shares.join(current.select(F.col("countrycode").alias("customer"), "score"), "customer")
            received = passed.groupBy(F.col("supplier").alias("countrycode")).agg(
                F.sum(F.col("share") * F.col("score")).alias("received")
            )
            score = 1 + PASSED_ON * F.coalesce("received", F.lit(0.0))
            current = current.join(received, "countrycode", "left").select(
                "countrycode", score.alias("score"), F.col("score").alias("before")
            )
        current = current.checkpoint()
        supplied = shares.select(F.col("customer").alias("countrycode")).distinct().withColumn("supplied", F.lit(True))
        total, passing, change = current.join(supplied, "countrycode", "left").agg(
            F.sum("score"), F.sum(F.when(F.col("supplied"), F.col("score")).otherwise(0.0)),
            F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")),
        ).first()
        if not total or change <= TOLERANCE:
            return current.select("countrycode", (F.col("score") / total).alias("importance"))
        fitting = current.count() / (total - PASSED_ON * passing)
        current = current.withColumn("score", F.col("score") * fitting)


def dependence(flows: DataFrame) -> DataFrame:
    """``countrycode, importance, customer_count, supplier_count`` of all countries that report or take part in ``flows``."""
    spark = flows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/checkpoints")
    pairs = supply(flows).checkpoint()
    codes = flows.select(F.explode(F.array("reportercode", "partnercode")).alias("countrycode")).distinct()
    countries = codes.where(F.col("countrycode") != WORLD).checkpoint()
    totals = pairs.groupBy("customer").agg(F.sum("value").alias("total"))
    shares = pairs.join(totals, "customer").select("supplier", "customer", (F.col("value") / F.col("total")).alias("share")).checkpoint()
    customers = pairs.groupBy(F.col("supplier").alias("countrycode")).agg(F.count("*").alias("customer_count"))
    suppliers = pairs.groupBy(F.col("customer").alias("countrycode")).agg(F.count("*").alias("supplier_count"))
    counted = importance(countries, shares).join(customers, "countrycode", "left").join(suppliers, "countrycode", "left")
    return counted.fillna(0, ["customer_count", "supplier_count"])


def supplier_dependence(spark: SparkSession, root: str) -> DataFrame:
    """:func:`dependence` of the trade flows, as the table ``supplier_dependence``."""
    configure_session(spark)
    flows = read_feed(spark, root, "trade_flows").select("reportercode", "partnercode", "flowcode", "primaryvalue")
    return as_table(dependence(flows), "supplier_dependence")
