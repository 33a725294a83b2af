"""Session settings every job relies on.

Scores compare dates and emit midnight-UTC timestamps, so the session time
zone must be UTC. Parsing uses the strict (CORRECTED) datetime parser, and
ANSI mode makes arithmetic and casts fail loudly instead of silently
producing NULL.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume; returns ``spark``."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Folder shared by all executors for snapshots and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``; without one, the SQL
    warehouse folder (also cluster-wide) is used.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")
