"""Fingerprints against plain sets of shingles, on invented texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskloom.llm.fingerprints import containment, likeness, merged, sketch_of, with_next_document, word_hashes


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def pairs(spark):
    """Parts and wholes of very unequal length, short texts and empty ones."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    rows = []
    for n in (400, 2000, 5000):
        whole = draw.choices(words, k=n)
        part = whole[50:350] + draw.choices(words, k=100)
        rows.append((" ".join(part), " ".join(whole)))
    rows += [("one two", "one two"), ("one two", "three"), ("", "one two three"), ("", ""), ("a b c d e f", "a b c d e f g h")]
    table = spark.createDataFrame(rows, "a string, b string")
    hashed = table.withColumns({"a_words": word_hashes(F.col("a")), "b_words": word_hashes(F.col("b"))})
    return rows, hashed.select(*(
        sketch_of(F.col(f"{text}_words"), share).alias(f"{text}_{name}")
        for text in "ab" for name, share in (("all", 1 - 2**-53), ("kept", 0.25), ("few", 0.05))
    ))


def test_all_hashes_give_exact_values(pairs):
    rows, table = pairs
    found = table.select(likeness("a_all", "b_all"), containment("a_all", "b_all", 1 - 2**-53)).collect()
    for (a, b), (alike, held) in zip(rows, found):
        one, other = shingles(a), shingles(b)
        assert alike == pytest.approx(len(one & other) / len(one | other) if one | other else 1)
        assert held == pytest.approx(len(one & other) / len(one) if one else 1)


def test_a_quarter_of_the_hashes_gives_near_values(pairs):
    rows, table = pairs
    for (a, b), (held,) in list(zip(rows, table.select(containment("a_kept", "b_kept")).collect()))[:3]:
        assert held == pytest.approx(len(shingles(a) & shingles(b)) / len(shingles(a)), abs=0.15)


def test_merged_fingerprints(pairs):
    """Merging keeps exactly the hashes that reading all shingles together would keep."""
    _, table = pairs
    limits = {"kept": 0.25, "few": 0.05}
    columns = [merged(f"a_{n}", f"b_{n}", share=s).alias(n) for n, s in limits.items()]
    thinned = merged("a_kept", "b_kept", share=0.05).alias("thinned")
    for row in table.select("a_all", "b_all", *columns, thinned).collect():
        every = sorted({*row.a_all, *row.b_all})
        for name, share in limits.items():
            assert row[name] == ([h for h in every if h < int((share - 0.5) * 2**64)] or every[:1])
        assert row.thinned == row.few


def test_rows_without_an_id_and_no_rows(spark):
    rows = [(None, "lost words"), (1, "first"), (None, None), (900, "last"), (900, "last")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text, r.next_text) for r in with_next_document(docs).collect())
    assert found == [(0, "", ""), (0, "lost words", ""), (1, "first", "last"), (900, "last", "first"), (900, "last", "last")]
    assert with_next_document(docs.limit(0)).count() == 0
