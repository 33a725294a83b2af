"""Bounded samples of labelled documents, and the split that keeps some labels unseen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row's checksum puts it in the part whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``size`` labelled documents, chosen by a hash of their id.

    The bound makes the ids safe to broadcast.  Rows whose label is null or
    that have no document are left out; a null text is read as empty.
    """
    chosen = (
        labels.where(F.col(label).isNotNull())
        .select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(size)
    )
    return docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled_id"]).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "label"
    )
