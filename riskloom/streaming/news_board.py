"""A live board of news per commodity and week, kept while the wire delivers stories.

The wire sends stories late, twice and out of order.  The board is a streaming
aggregation over sliding weeks without a watermark, so no story comes too
late, and a story delivered again is recognised by a digest of all its
columns.  Both states live in the query's checkpoint: a board that is started
again goes on where it stopped.

Each batch replaces the board's table.  A batch that is repeated after a
failure writes the same board again, so nothing is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import first_of
from riskloom.plans.news import is_bad, wire_stories
from riskloom.session import configure_session, shared_folder
from riskloom.sources.feeds import FEED_SCHEMAS, feed_path
from riskloom.sources.snapshots import publish_snapshot

BOARD = "live_news_board"
BOARD_SCHEMA = "commodity string, window_start date, story_count long, bad_count long, last_story timestamp"


def board_of(wire: DataFrame) -> DataFrame:
    """Stories, bad stories and the latest story per commodity and week; a week starts every day.

    Works alike on a stream of the wire's rows and on a table of them.
    """
    delivery = F.sha2(F.to_json(F.struct(*wire.columns)), 256)
    stories = wire_stories(wire.withColumn("delivery", delivery), "delivery").withColumn(
        "told_at", first_of("raw_date", "d/M/yyyy H:m:s", "d/M/yyyy")
    )
    once = stories.where(F.col("told_at").isNotNull()).dropDuplicates(["delivery"])
    weeks = once.groupBy("commodity", F.window("told_at", "7 days", "1 day").alias("week")).agg(
        F.count("*").alias("story_count"), F.sum(is_bad("tag")).alias("bad_count"), F.max("told_at").alias("last_story")
    )
    return weeks.select(
        "commodity", F.col("week.start").cast("date").alias("window_start"), "story_count", "bad_count", "last_story"
    )


def update_board(wire: DataFrame, folder: str) -> DataFrame:
    """Take in all rows that the stream ``wire`` has to offer and return the board after them.

    ``folder`` holds the board's progress; with the same folder, a later call
    takes in only what is new.
    """
    spark, written = wire.sparkSession, []
    query = (
        board_of(wire).writeStream.outputMode("complete").trigger(availableNow=True)
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(lambda board, _: written.append(publish_snapshot(board, f"{folder}/{BOARD}")))
        .start()
    )
    query.awaitTermination()
    if written:
        return spark.read.schema(BOARD_SCHEMA).parquet(written[-1])
    return spark.table(BOARD) if spark.catalog.tableExists(BOARD) else spark.createDataFrame([], BOARD_SCHEMA)


def live_news_board(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The board of the tagged news wire.

    A new board is begun unless ``folder`` names one that is to go on.
    """
    configure_session(spark)
    # The pattern lets a feed be one file or a folder that files arrive in.
    wire = spark.readStream.schema(FEED_SCHEMAS["news_tagged"]).parquet(f"{feed_path(root, 'news_tagged')}*")
    return update_board(wire, folder or f"{shared_folder(spark)}/{BOARD}-{uuid.uuid4().hex}")
