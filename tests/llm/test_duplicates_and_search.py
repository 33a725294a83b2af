"""Similarity join, repeated text, fingerprints and vector search against brute force, on invented rows."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import repeated_text
from riskloom.llm import similar_documents as similar_documents_module
from riskloom.llm.components import components
from riskloom.llm.fingerprints import with_next_document
from riskloom.llm.nearest_vectors import nearest_embeddings, top_products
from riskloom.llm.repeated_text import with_stretches, without_repeats, without_stretches
from riskloom.llm.similar_documents import one_of_each_class, similar_documents


def invented_texts() -> list[str | None]:
    """Random words with exact copies, edited copies and shared passages; made up for these tests."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(4000)]
    plain = [" ".join(draw.choices(words, k=120)) for _ in range(30)]
    passage = " ".join(draw.choices(words, k=60))
    near = [" ".join("edited" if i == spot else w for i, w in enumerate(plain[0].split())) for spot in (10, 60, 110)]
    holders = [f"{t} {passage} {t[::-1]}" for t in plain[1:6]]
    return [*plain, *near, *holders, plain[7], plain[7], None, "", "ab " * 400, "one two", "one two", passage + "é" * 150]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, text, 1) for i, text in enumerate(invented_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, size int").repartition(3)


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_links_and_classes_match_brute_force(docs):
    sets = [shingles(t) for t in invented_texts()]
    near = [[a == b or len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
    found = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i * 7: sum(row) - 1 for i, row in enumerate(near)}
    assert all((found[i * 7].class_id == found[j * 7].class_id) for i in range(len(sets)) for j in range(i) if near[i][j])
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.class_id for r in found.values()})
    assert similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2_048, 100])
def test_large_groups_of_distinct_near_copies_stay_whole(spark, monkeypatch, block):
    monkeypatch.setattr(similar_documents_module, "BLOCK", block)
    # Made-up words: groups of edited copies, and texts that share a long passage but are no near copies.
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(5000)]
    texts = []
    for _ in range(4):
        base = draw.choices(words, k=300)
        for _ in range(260):
            copy = list(base)
            for spot in draw.sample(range(300), 2):
                copy[spot] = draw.choice(words)
            texts.append(" ".join(copy))
    passage = draw.choices(words, k=60)
    texts += [" ".join(passage + draw.choices(words, k=100)) for _ in range(600)]
    # Pairs within the common passage's buckets, which have to be split.
    texts += [f"{text} {text[:6]}" for text in texts[-20:]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in similar_documents(rows).collect()}
    for start in range(0, 1040, 260):
        group = [found[i] for i in range(start, start + 260)]
        assert {r.class_id for r in group} == {start}
        assert sum(r.n_links for r in group) >= 0.998 * 260 * 259
    assert [found[i].class_id for i in range(1040, 1660)] == [*range(1040, 1640), *range(1620, 1640)]


def test_comparing_a_large_block_holds_one_matrix_of_pairs():
    """Sizes of intersections are exact, and take little more memory than their own matrix."""
    draw = np.random.default_rng(3)
    held = draw.random((2_000, 60)) < 0.5
    sets = [np.flatnonzero(row).astype("<u4") for row in held]
    tracemalloc.start()
    found = similar_documents_module.overlaps(sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == held.astype(int) @ held.T.astype(int)).all()
    assert peak < 1.5 * found.nbytes


def test_repeated_rows_keep_one_whole_text(spark):
    # Made-up words; three rows share the id 1, two of them their text as well.
    draw = random.Random(12)
    plain = [" ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(80)) for _ in range(4)]
    rows = [(1, plain[0]), (1, plain[0]), (1, plain[1]), (2, plain[2]), (3, plain[2]), (3, plain[3]), (None, plain[3]), (4, plain[1])]
    kept = one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string"))
    left = sorted((r.doc_id, r.text) for r in without_repeats(kept).collect())
    assert left == sorted([(1, plain[0]), (1, plain[1]), (2, plain[2]), (3, plain[3])])


@pytest.mark.parametrize("large", [500, 1])
def test_removed_bytes_match_brute_force(docs, monkeypatch, large):
    monkeypatch.setattr(repeated_text, "LARGE_NAME", large)
    raws = [(t or "").encode() for t in invented_texts()]
    starts: dict[bytes, int] = {}
    for raw in raws:
        for p in range(len(raw) - 199):
            starts[raw[p : p + 200]] = starts.get(raw[p : p + 200], 0) + 1
    found = with_stretches(docs.withColumn("row_id", F.col("doc_id"))).collect()
    for row in found:
        raw = raws[row.doc_id // 7]
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - 199):
            if starts[raw[p : p + 200]] > 1:
                gone[p : p + 200] = True
        assert without_stretches(raw, row.stretches)[0] == np.frombuffer(raw, np.uint8)[~gone].tobytes()


def test_repeats_are_cut_and_rows_kept(docs):
    cut = without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert without_repeats(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_lose_only_what_repeats(spark):
    # Made-up words; two texts under one id and two without an id, of which one holds a passage of the first.
    draw = random.Random(13)
    a, b, c, passage = (" ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n)) for n in (90, 90, 90, 40))
    rows = [(1, f"{a} {passage}", "x"), (1, b, "y"), (None, f"{passage} {c}", "z"), (None, b[::-1], None)]
    cut = without_repeats(spark.createDataFrame(rows, "doc_id long, text string, stretches string")).collect()
    kept = {r.stretches: r.text for r in cut}
    assert kept["y"] == b and kept[None] == b[::-1]
    assert kept["x"].strip() == a and kept["z"].strip() == c


def test_each_document_meets_the_next(spark):
    ids = [3, 4, 255, 256, 257, 5000, 10**7, 10**12]
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    found = {r.doc_id: r.next_text for r in with_next_document(rows).collect()}
    assert found == {i: f"text {j}" for i, j in zip(ids, [*ids[1:], ids[0]])}


def test_top_products_match_brute_force(spark):
    # Few distinct values, so that scores tie often.
    vectors = np.random.default_rng(3).integers(-2, 3, (300, 10)).astype(float)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(frame, frame.where("vec_id < 20"), 5).collect()}
    for query in range(20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert [found[query, k + 1] for k in range(5)] == [(i, scores[i]) for i in order]


def test_large_vectors_take_part_and_non_finite_ones_do_not(spark, scratch_dir):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(120, 6)).astype(np.float32)
    vectors[[7, 50, 90]] *= np.float32(1e5)
    vectors[[8, 100]] *= np.float32(1e30)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    for i, odd in ((20, float("nan")), (21, float("inf")), (22, None)):
        rows[i] = (i, [odd, *rows[i][1][1:]])
    rows[23] = (23, None)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_embeddings(spark, scratch_dir).collect()}
    whole = {i: [floor(x * 256) for x in v] for i, v in rows if i not in (20, 21, 22, 23)}
    assert len(found) == 15
    for query in (0, 50, 100):
        scores = {i: sum(a * b for a, b in zip(v, whole[query])) for i, v in whole.items() if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        assert [found[query, k + 1] for k in range(5)] == [(i, min(scores[i], 2**63 - 1)) for i in best]


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in components(edges).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_checksum_of_edited_text(spark, scratch_dir):
    from riskloom.llm.fingerprints import document_fingerprints

    texts = ["añb cde", "", "wxyz"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows.write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r.edited_sha256 for r in document_fingerprints(spark, scratch_dir).collect()}
    edited = ["añb ", "", "wxañ"]
    assert found == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(edited)}
