"""Exact search for the vectors of highest integer inner product.

Every vector is summarised at several resolutions by the mean and deviation
of its segments.  For two vectors these give an upper bound of the inner
product (a lower bound of the distance), coarse first and finer for what
remains; exact products are computed for the survivors alone.  Queries and
candidates meet in a grid of blocks of bounded size, and the best of each
block are merged per query.

Vectors that are null or hold null or non-finite components take no part.
Products of vectors with a component beyond 2**20 could leave the exact range
of floating point, so these are computed with whole numbers of any size.  They
rank by their exact value; a ``score`` beyond 64 bits is given as the nearest
64-bit number.  Only vectors of equal length are compared.  Rows that
repeat the query's id count as the query itself; other repeated rows all
count.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import read_table

SEGMENTS = (1, 4, 16)
CANDIDATES_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 2_048
SCALE = 256
LARGEST = 1 << 20


def segment_summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that dot products bound inner products."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    lengths = np.diff(edges)
    sums = np.add.reduceat(vectors, edges[:-1], axis=1)
    squares = np.add.reduceat(vectors * vectors, edges[:-1], axis=1)
    spread = np.sqrt(np.maximum(squares - sums * sums / lengths, 0))
    return np.hstack([sums / np.sqrt(lengths), spread])


def block_best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """``(query, vec_id, score)`` of the ``k`` best candidates of each query, smaller ids first among equals."""
    levels = [(segment_summary(queries, n), segment_summary(vectors, n)) for n in SEGMENTS]
    found = []
    for i, query_id in enumerate(query_ids.tolist()):
        own, stats = levels[0]
        bounds = stats @ own[i]
        left = np.flatnonzero(ids != query_id)
        if len(left) > k:
            first = left[np.argpartition(-bounds[left], k - 1)[:k]]
            least = (vectors[first] @ queries[i]).min() - 0.5
            left = left[bounds[left] >= least]
            for own, stats in levels[1:]:
                bounds = stats[left] @ own[i]
                if len(left) > k:
                    first = left[np.argpartition(-bounds, k - 1)[:k]]
                    least = max(least, (vectors[first] @ queries[i]).min() - 0.5)
                left = left[bounds >= least]
        scores = vectors[left] @ queries[i]
        best = np.lexsort((ids[left], -scores))[:k]
        found += [(query_id, int(ids[left[b]]), int(scores[b])) for b in best]
    return found


def exact_best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """The result of ``block_best`` for vectors of any size."""
    large, asked_large = (np.abs(x).max(axis=1) > LARGEST for x in (vectors, queries))
    found = block_best(queries[~asked_large], query_ids[~asked_large], vectors[~large], ids[~large], k)
    if not large.any() and not asked_large.any():
        return found
    best: dict[int, list[tuple]] = {}
    for query_id, vec_id, score in found:
        best.setdefault(query_id, []).append((query_id, vec_id, score))
    whole = np.frompyfunc(int, 1, 1)
    few = whole(vectors[large])
    every = whole(vectors) if asked_large.any() else few
    out = []
    for query, query_id, beyond in zip(queries, query_ids.tolist(), asked_large):
        others, names = (every, ids) if beyond else (few, ids[large])
        scores = others @ whole(query) if len(others) else []
        rows = [] if beyond else best.get(query_id, [])
        rows = rows + [(query_id, int(i), int(x)) for i, x in zip(names, scores) if i != query_id]
        out += sorted(rows, key=lambda row: (-row[2], row[1]))[:k]
    return out


def sortable(number: int) -> bytes:
    """Bytes that sort as the whole numbers they stand for."""
    size = (abs(number).bit_length() + 7) // 8
    if number < 0:
        return (2**15 - size).to_bytes(2, "big") + (256**size + number).to_bytes(size, "big")
    return (2**15 + size).to_bytes(2, "big") + number.to_bytes(size, "big")


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` for tables of ``vec_id`` and integer-valued ``vector``."""
    columns = -(-max(1, vectors.count()) // CANDIDATES_PER_BLOCK)
    lines = -(-max(1, queries.count()) // QUERIES_PER_BLOCK)
    place = {"width": F.size("vector"), "line": F.pmod(F.xxhash64("vec_id"), F.lit(lines)), "column": F.pmod(F.xxhash64("vec_id"), F.lit(columns))}
    # Names of their own keep the two sides apart where both come from one table.
    named = (F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    asked = queries.select(*named, *(place[c].alias(c) for c in ("width", "line"))).withColumn(
        "column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1)).cast("array<long>"))
    )
    offered = vectors.select("vec_id", "vector", *(place[c].alias(c) for c in ("width", "column"))).withColumn(
        "line", F.explode(F.sequence(F.lit(0), F.lit(lines - 1)).cast("array<long>"))
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            asked_for, offers = np.array(left["query"].tolist(), float), np.array(right["vector"].tolist(), float)
            found = exact_best(asked_for, left["query_id"].to_numpy(), offers, right["vec_id"].to_numpy(), k)
        rows = [(query, vec, min(max(score, -(2**63)), 2**63 - 1), sortable(score)) for query, vec, score in found]
        kinds = {"query_id": "int64", "vec_id": "int64", "score": "int64", "exact": object}
        return pd.DataFrame(rows, columns=list(kinds)).astype(kinds)

    blocks = ["width", "line", "column"]
    found = asked.groupBy(*blocks).cogroup(offered.groupBy(*blocks)).applyInPandas(
        search, "query_id long, vec_id long, score long, exact binary"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("exact"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, by the product of scaled integer components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = read_table(spark, root, "embeddings").where((F.size("embedding") > 0) & F.coalesce(finite, F.lit(False)))
    vectors = usable.select("vec_id", F.transform("embedding", lambda x: whole_part(x.cast("double") * SCALE)).alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def whole_part(x: Column) -> Column:
    """The floor of a double, as a double; those from 2**53 on are whole already and may exceed 64 bits."""
    return F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)
