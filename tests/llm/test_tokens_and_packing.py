"""Token counts, token ids and packing against the tokenizer library, on invented texts."""

from __future__ import annotations

import gc
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm import token_pieces
from riskloom.llm.best_fit import best_fit_decreasing, packed_matrix
from riskloom.llm.first_fit import first_fit_decreasing, pack_documents, place_pieces, power_lengths
from riskloom.llm.token_counts import TokenCounter, count_tokens

TEXTS = [
    "The quick brown fox, it's DON'T.", "", None, "  \n\t ", "a<|endoftext|>b <|startoftext|>", "x\x00y\x85z w \x1c q",
    "İstanbul ΣΑΣ é ﬁ 漢字 🙂 1234", "Straße\r\nÜber   den", "word " * 3000, "word " * 3000, "zq" * 500,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids(path):
    library = Tokenizer.from_file(path)
    return [library.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_counts_equal_the_library(spark, docs, path, ids):
    counter = TokenCounter(path)
    assert [counter.count(t or "") for t in TEXTS] == [len(x) for x in ids]
    rows = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()}
    assert rows == {i: (len((t or "").encode()), len(x)) for i, (t, x) in enumerate(zip(TEXTS, ids))}
    assert count_tokens(docs.limit(0), path).count() == 0


def test_workers_drop_the_encoder_after_packing(spark, docs, path):
    """Workers that go on to other work hold no tokenizer and no cached words any more."""
    pack_documents(docs.repartition(8), path).count()

    def encoders(batches):
        gc.collect()
        held = sum(type(thing).__name__ == "TokenIds" for thing in gc.get_objects())
        for batch in batches:
            yield batch.assign(id=held)

    assert spark.range(0, 64, 1, 16).mapInPandas(encoders, "id long").where("id > 0").count() == 0


def test_packed_pieces_hold_every_id_once(docs, path, ids):
    pieces = pack_documents(docs, path, length=256).toPandas().sort_values(["doc_id", "start"])
    for doc_id, own in pieces.groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == [*ids[doc_id], 2]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["length"].sum() <= 256
    assert pieces["doc_id"].nunique() == len(TEXTS)
    assert pack_documents(docs.limit(0), path).count() == 0


def test_matrix_rows_unpack_to_the_documents(docs, path, ids):
    parts = {}
    for row in packed_matrix(docs, path, length=128).collect():
        assert len(row.input_ids) == len(row.position_ids) == 128
        ends = row.cumulative_lengths
        for doc_id, start, low, high in zip(row.doc_ids, row.doc_starts, ends, ends[1:]):
            parts[doc_id, start] = row.input_ids[low:high]
            assert row.position_ids[low:high] == list(range(high - low))
    for doc_id, own in enumerate(ids):
        assert [x for key in sorted(parts) if key[0] == doc_id for x in parts[key]] == [*own, 2]


def test_rows_without_an_id_are_packed(spark, path, monkeypatch):
    monkeypatch.setattr(token_pieces, "TEXT_PER_GROUP", 40)
    for ids in ([None, None], [None, 1, None, 1]):
        rows = spark.createDataFrame([(i, f"some text {n}") for n, i in enumerate(ids)], "doc_id long, text string")
        key = lambda i: (i is None, i or 0)
        assert sorted((r.doc_id for r in pack_documents(rows, path, length=64, slack=64).collect()), key=key) == sorted(ids, key=key)
        packed = [i for r in packed_matrix(rows, path, length=64).collect() for i in r.doc_ids]
        assert sorted(packed, key=key) == sorted(ids, key=key)
    empty = rows.limit(0)
    assert packed_matrix(empty, path).count() == pack_documents(empty, path).count() == 0


def test_fits_match_plain_searches():
    sizes = np.random.default_rng(1).integers(1, 101, 300)
    bins, best = first_fit_decreasing(sizes, 100), best_fit_decreasing(sizes, 100)
    free, rooms = [], []
    for i in np.argsort(-sizes, kind="stable"):
        place = next((b for b, room in enumerate(free) if room >= sizes[i]), len(free))
        free += [100] * (place == len(free))
        free[place] -= sizes[i]
        assert bins[i] == place
        tight = min((room for room in rooms if room >= sizes[i]), default=None)
        if tight is None:
            rooms.append(100 - sizes[i])
        else:
            rooms[rooms.index(tight)] -= sizes[i]
    assert sorted(100 - sizes[b].sum() for b in best) == sorted(rooms)


def test_underfull_sequences_are_cut_at_powers_of_two():
    assert power_lengths(150, 64) == [64, 64, 16, 4, 2]
    placed = place_pieces(np.array([60, 9, 5]), 64, slack=8)
    filled = {}
    for _, _, length, sequence, _ in placed:
        filled[sequence] = filled.get(sequence, 0) + length
    assert sorted(filled.values()) == [2, 4, 8, 60]
