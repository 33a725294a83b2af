"""Benchmark passages against a plain search, on invented texts."""

from __future__ import annotations

import random
import re

import pytest

from riskloom.llm.benchmark_text import with_benchmark_spans, without_benchmark_text

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text: str | None, items: list[tuple]) -> tuple[set[int], set[str]]:
    """Hit word positions and items, window by window."""
    words, hit, named = words_of(text), set(), set()
    for item, passage in items:
        asked = words_of(passage)
        size = min(10, len(asked))
        for i in range(len(asked) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == asked[i : i + size]:
                    hit |= set(range(j, j + size))
                    named |= {item} - {None}
    return hit, named


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up words, so few that windows also meet by chance.
    draw = random.Random(3)
    vocabulary = ["ab", "Cd", "é", "ÉF", "9x", "gh"]
    items = [(f"i{n}", " ".join(draw.choices(vocabulary, k=k))) for n, k in enumerate([1, 4, 9, 10, 11, 25, 25, 40])]
    items += [("i5", items[5][1]), ("copy", items[6][1]), (None, items[7][1]), ("none", None), ("blank", " -- ")]
    texts = [" ".join(draw.choices(vocabulary[2:], k=60)) for _ in range(20)]
    texts += [f"({texts[i]}) {passage}!" for i, (_, passage) in enumerate(items) if passage]
    texts += [None, "", "...", items[5][1].upper(), items[7][1].replace(" ", " - "), items[4][1] * 2, texts[-1], "zz " * 30_000 + items[5][1]]
    docs = spark.createDataFrame([(i // 2, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, spans string")
    return docs.repartition(4), spark.createDataFrame(items, "item_id string, text string"), texts, items


def test_spans_and_items_match_a_plain_search(tables):
    docs, benchmark, texts, items = tables
    got = with_benchmark_spans(docs, benchmark).collect()
    assert len(got) == len(texts)
    for row in got:
        hit, named = plain(row.text, items)
        assert row.n_words == len(words_of(row.text))
        assert [i for s in row.spans for i in range(s.first - 1, s.last)] == sorted(hit)
        assert row["items"] == sorted(named)


def test_removed_spans_and_documents(tables):
    docs, benchmark, texts, items = tables
    expected = []
    for text in texts:
        hit, _ = plain(text, items)
        expected.append((text is None, [w for i, w in enumerate(words_of(text)) if i not in hit]))
    cut = without_benchmark_text(docs, benchmark)
    assert cut.columns == docs.columns
    assert sorted((r.text is None, words_of(r.text)) for r in cut.collect()) == sorted(expected)
    whole = without_benchmark_text(docs, benchmark, whole_documents=True).collect()
    assert sorted(r.text or "" for r in whole) == sorted(t or "" for t in texts if not plain(t, items)[0])


def test_text_around_a_passage_stays(spark):
    passage = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    docs = spark.createDataFrame([(1, f" Before, {passage.upper()}; after."), (2, passage)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_benchmark_text(docs, benchmark).collect()} == {1: " Before, ; after.", 2: ""}


def test_empty_tables(tables):
    docs, benchmark, texts, _ = tables
    assert with_benchmark_spans(docs.limit(0), benchmark).count() == 0
    assert without_benchmark_text(docs, benchmark.limit(0)).count() == len(texts)
