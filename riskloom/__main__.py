"""Command line: ``python -m riskloom <command> --root <feeds folder> ...``.

Commands:

* ``preflight`` -- write the list of raw dates that would make strict jobs fail.
* ``refresh``   -- write the eight score snapshots for ``--as-of``.
* ``publish``   -- write the curated tables (``--tables`` to choose).
* ``history``   -- write the score histories for ``--start`` .. ``--end``.
* ``overview``  -- write the risk overview for ``--as-of``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import overview, publish
from riskloom.session import shared_folder
from riskloom.sources.snapshots import publish_snapshot


def written(spark: SparkSession, report: DataFrame, out: str | None, name: str) -> None:
    """Write a report as a snapshot and print where it lies and how many rows it has."""
    path = publish_snapshot(report, f"{out or shared_folder(spark)}/{name}")
    print(f"{path}\t{spark.read.parquet(path).count()}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riskloom")
    parser.add_argument("command", choices=["preflight", "refresh", "publish", "history", "overview"])
    parser.add_argument("--root", required=True, help="folder holding <feed>.parquet")
    parser.add_argument("--out", default=None, help="output folder (default: under spark.checkpoint.dir)")
    parser.add_argument("--as-of", default="2025-12-31")
    parser.add_argument("--start", default="2025-01-01")
    parser.add_argument("--end", default="2025-12-31")
    parser.add_argument("--tables", nargs="*", default=None)
    parser.add_argument("--ui", action="store_true", help="keep the Spark web UI on")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"riskloom-{args.command}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.command == "preflight":
        written(spark, overview.strict_date_violations(spark, args.root), args.out, "strict_date_violations")
    elif args.command == "refresh":
        overview.refresh_scores(spark, args.root, args.as_of, args.out).show()
    elif args.command == "publish":
        for name, count in publish.publish_datasets(spark, args.root, args.out, args.tables).items():
            print(f"{name}\t{count}")
    elif args.command == "history":
        for name, path in publish.publish_histories(spark, args.root, args.start, args.end, args.out).items():
            print(f"{name}\t{path}")
    else:
        written(spark, overview.risk_overview(spark, args.root, args.as_of), args.out, "risk_overview")


if __name__ == "__main__":
    main()
