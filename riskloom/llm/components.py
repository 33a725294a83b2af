"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import cut_lineage


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least node next to it."""
    both = edges.union(edges.select("b", "a"))
    side = both if larger else edges
    least = side.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = side.join(least, "a")
    moved = linked.where(F.col("b") > F.col("a")) if larger else linked.where(F.col("b") != F.col("least"))
    kept = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        kept = kept.union(least.select("a", F.col("least").alias("b")))
    return kept.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for all nodes of ``edges`` (``a``, ``b``).

    Alternates the two star operations until nothing changes, which takes a
    number of turns that grows with the logarithm of the longest chain.
    """

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = cut_lineage(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before, now = None, state(current)
    while now != before and now[0]:
        current = cut_lineage(star(star(current, larger=True), larger=False))
        before, now = now, state(current)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
