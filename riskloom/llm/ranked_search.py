"""Exact ranked search for the documents that best match each query.

Documents are scored by how often the query's terms occur in them, how rare
those terms are, and how long the documents are.  Every document is indexed,
in shards that each fit a task.  Beside each term's largest impact, a shard
stores the largest joint impact of pairs of terms over the documents that hold
both.  A pair's documents can't score more than that, which is often less than
the two terms' own maxima together.  The search adds up these bounds to skip
all documents that can't reach a query's ``k`` best: first those found only
under terms of low bounds, then those whose score so far is too low.

A search of a random sample of the index comes first.  Its ``k``-th best score
is a score that the true ``k``-th best reaches too, so the full search skips
from its first document on and returns few rows per shard.

Terms are runs of ASCII letters and digits and of all non-ASCII characters; the
case of A-Z doesn't matter.  Null and empty texts have no terms and are never
found.  Equal scores rank by ``doc_id``, null last; repeated documents all
count.  Each row of the queries is a query, also where ids repeat; one without
terms finds nothing.  Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import cut_lineage, read_table

QUERIES_AT_ONCE = 2_000
SAMPLE_SHARE = 0.02
FOUND = "query int, doc_id long, score long"
FOLDED = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else ord(" ") for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(FOLDED).split()


@dataclass
class Weights:
    """What a search needs to know of the whole collection and its queries.

    A query is a list of units, each a pair of terms or a term alone.
    """

    queries: list[list[tuple[int, ...]]]
    terms: np.ndarray
    n_docs: int
    n_terms: int

    def impacts(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each occurring term adds to its document's score."""
        room = 50 + 50 * lengths * self.n_docs // self.n_terms
        return self.terms[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * room))


class Shard:
    """An inverted index of some documents, with the largest impacts of terms and of pairs of terms."""

    def __init__(self, batch: pa.RecordBatch, weights: Weights):
        known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        self.ids = np.rec.fromarrays([~known, batch.column("doc_id").fill_null(0).to_numpy()], names="unknown,id")
        sizes = batch.column("terms").value_lengths().to_numpy()
        docs = np.repeat(np.arange(len(batch)), sizes)
        terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        impacts = weights.impacts(terms, counts, np.repeat(batch.column("n_terms").to_numpy(), sizes))
        order = np.argsort(terms, kind="stable")
        present, starts = np.unique(terms[order], return_index=True)
        docs, impacts = np.split(docs[order], starts[1:]), np.split(impacts[order], starts[1:])
        self.postings = dict(zip(present.tolist(), zip(docs, impacts)))
        self.bounds = {(term,): int(impacts.max()) for term, (_, impacts) in self.postings.items()}
        self.scores = np.zeros(len(batch), np.int64)
        for pair in {unit for units in weights.queries for unit in units if len(unit) == 2}:
            self.bounds[pair] = max(self.joint_maximum(*pair), *(self.bounds.get((term,), 0) for term in pair))

    def joint_maximum(self, a: int, b: int) -> int:
        """The largest sum of two terms' impacts over the documents that hold both."""
        if a not in self.postings or b not in self.postings:
            return 0
        (docs, impacts), (others, more) = self.postings[a], self.postings[b]
        self.scores[docs] = impacts
        first = self.scores[others]
        self.scores[docs] = 0
        return int((first + more)[first > 0].max(initial=0))

    def search(self, units: list[tuple[int, ...]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, and their scores."""
        units = sorted((unit for unit in units if self.bounds.get(unit)), key=self.bounds.get)
        reach = np.cumsum([self.bounds[unit] for unit in units])
        # Documents found only under the first units can't score enough.
        split = int(np.searchsorted(reach, least))
        for docs, impacts in self.lists(units[split:]):
            self.scores[docs] += impacts
        left = np.flatnonzero(self.scores)
        scores = self.scores[left]
        self.scores[left] = 0
        for i in range(split - 1, -1, -1):
            enough = scores + reach[i] >= least
            left, scores = left[enough], scores[enough]
            for docs, impacts in self.lists([units[i]]):
                at = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
                scores = scores + np.where(docs[at] == left, impacts[at], 0)
        enough = scores >= least
        return left[enough], scores[enough]

    def lists(self, units: list[tuple[int, ...]]) -> list[tuple[np.ndarray, np.ndarray]]:
        return [self.postings[term] for unit in units for term in unit if term in self.postings]


def searcher(weights: Weights, least: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's search: the ``k`` best of its documents for each query, if they score ``least`` or more."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = least.copy()
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            shard = Shard(batch, weights)
            for query, units in enumerate(weights.queries):
                docs, scores = shard.search(units, int(needed[query]))
                if not len(docs):
                    continue
                ids = shard.ids[docs]
                if query in best:
                    ids, scores = np.concatenate([best[query][0], ids]), np.concatenate([best[query][1], scores])
                order = np.lexsort((ids["id"], ids["unknown"], -scores))[:k]
                best[query] = ids[order], scores[order]
                if len(order) == k:
                    needed[query] = max(needed[query], scores[order[-1]])
        for query, (ids, scores) in best.items():
            columns = [np.full(len(ids), query, np.int32), pa.array(ids["id"], mask=ids["unknown"]), scores]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])

    return search


def indexed(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts`` of all documents with any term; ``terms`` are those of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append(list(found.keys()))
                counts.append(list(found.values()))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>").where("n_terms > 0")


def units_of(terms: list[int], weights: np.ndarray) -> list[tuple[int, ...]]:
    """A query's terms in pairs of similar weight, the rarest alone if their number is odd."""
    ordered = sorted(terms, key=lambda t: (weights[t], t))
    return [tuple(ordered[i : i + 2]) for i in range(0, len(ordered), 2)]


def search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``query, rank, doc_id, score`` for queries given by their texts; ``query`` is the place in the list."""
    asked = [sorted(set(terms_of((text or "").encode()))) for text in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    index = cut_lineage(indexed(docs, vocabulary))
    n_docs, n_terms = index.agg(F.count("*"), F.sum("n_terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    rarity = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    queries = [units_of([vocabulary[t] for t in terms], rarity) for terms in asked]
    weights = Weights(queries, rarity, n_docs, n_terms or 1)

    least = np.ones(len(texts), np.int64)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))

    def best(part: DataFrame) -> DataFrame:
        found = part.mapInArrow(searcher(weights, least, k), FOUND)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    for row in best(index.sample(SAMPLE_SHARE, seed=1)).where(F.col("rank") == k).collect():
        least[row["query"]] = row["score"]
    return best(index)


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` best documents for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``.  Many queries are searched in blocks, one after the other.
    """
    spark = docs.sparkSession
    blocks = -(-max(1, queries.count()) // QUERIES_AT_ONCE)
    dealt = cut_lineage(queries.select("item_id", "text", F.floor(F.rand(seed=1) * blocks).alias("block")))
    found = []
    for block in range(blocks):
        rows = dealt.where(F.col("block") == block).collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        ranked = search_block(docs, [r["text"] for r in rows], k)
        found.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, found)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=50)
