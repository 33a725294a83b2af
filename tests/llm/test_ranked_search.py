"""Ranked search against scoring every document for every query, on invented texts."""

from __future__ import annotations

import random
import re
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import ranked_search
from riskloom.llm.ranked_search import Shard, Weights, ranked_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def plain_search(docs: list[tuple], text: str | None, k: int) -> list[tuple]:
    parts = [(doc_id, terms_of(t)) for doc_id, t in docs]
    parts = [(doc_id, t) for doc_id, t in parts if t]
    count, total, found = len(parts), sum(len(t) for _, t in parts), []
    weights = {q: floor(1000 * log((2 * count + 2) / (2 * sum(q in t for _, t in parts) + 1))) for q in set(terms_of(text))}
    for doc_id, terms in parts:
        room = 50 + 50 * len(terms) * count // total
        occurs = {q: terms.count(q) for q in weights}
        score = sum(w * (10**9 * occurs[q] // (1000 * occurs[q] + 20 * room)) for q, w in weights.items())
        if score > 0:
            found.append((-score, doc_id is None, doc_id or 0))
    return [(rank, None if unknown else doc_id, -score) for rank, (score, unknown, doc_id) in enumerate(sorted(found)[:k], 1)]


def invented(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Made-up texts over words of very unequal frequency, with copies, odd rows and a very long text."""
    draw = random.Random(seed)
    words = [f"{'Wé'[i % 2]}{i}" for i in range(60)]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(60)], k=draw.randint(1, 80))) for _ in range(300)]
    texts += texts[:20] * 2 + [None, "", "?!", "w0 " * 50_000, "UPPER w1-w2_É3 é3"]
    docs = [(i - 5 if i % 97 else None, text) for i, text in enumerate(texts)]
    queries = [(f"q{i}", " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(12)]
    return docs, [*queries, ("none", None), ("blank", " "), ("absent", "zz yy"), ("upper", "w0 W0 É3 upper")]


@pytest.mark.parametrize("at_once", [2_000, 5])
def test_best_documents_equal_a_plain_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "SAMPLE_SHARE", 0.3)
    docs, queries = invented(7)
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    got: dict = {}
    for r in ranked_documents(table, spark.createDataFrame(queries, "item_id string, text string"), k=10).collect():
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    expected = {name: plain_search(docs, text, 10) for name, text in queries}
    assert {name: sorted(rows) for name, rows in got.items()} == {name: rows for name, rows in expected.items() if rows}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert ranked_documents(docs.limit(0), queries, k=5).count() == 0
    assert ranked_documents(docs, queries.limit(0), k=5).count() == 0


def test_a_pair_bounds_documents_below_its_terms_own_maxima():
    # Made-up postings: term 0 is strong in document 0, term 1 in document 1, and both are weak in document 2.
    columns = {"doc_id": [0, 1, 2], "n_terms": [9, 9, 9], "terms": [[0], [1], [0, 1]], "counts": [[9], [9], [1, 1]]}
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    batch = pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns.values(), kinds)], list(columns))
    shard = Shard(batch, Weights([[(0, 1)]], np.array([100, 100]), 3, 27))
    apart = shard.bounds[(0,)] + shard.bounds[(1,)]
    assert shard.bounds[(0, 1)] < apart
    docs, scores = shard.search([(0, 1)], 1)
    assert docs.tolist() == [0, 1, 2] and scores.max() <= shard.bounds[(0, 1)]
    assert len(shard.search([(0, 1)], shard.bounds[(0, 1)] + 1)[0]) == 0
