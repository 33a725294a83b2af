"""Documents as pieces of token ids that packing can place freely.

Ids come from the tokenizer library, one word at a time through a bounded
cache, and travel as little-endian bytes.  A document longer than a sequence
is cut into full pieces and a rest, so no task ever needs a whole long
document's neighbours, and every id lies in exactly one piece.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.word_bpe import PLAIN_CHUNK, ChunkCache, WordSplitter, chunks

CACHED_CHUNKS = 500_000
CACHED_WORDS = 200_000
TEXT_PER_GROUP = 24_000_000
ARROW_KINDS = {
    "long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()),
}


class TokenIds:
    """Token ids of texts, as little-endian 16-bit or 32-bit integers."""

    def __init__(self, path: str):
        self.splitter = WordSplitter(path)
        self.model = self.splitter.tokenizer.model
        self.code = "H" if self.splitter.tokenizer.get_vocab_size() < 1 << 16 else "I"
        self.width = array(self.code).itemsize
        self.cache = ChunkCache(self.encode_chunk, CACHED_CHUNKS)
        self.words = ChunkCache(self.encode_word, CACHED_WORDS)

    def pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def encode_word(self, word: str) -> bytes:
        tokens = self.model.tokenize(word)
        return self.pack([tokens[0].id] if len(tokens) == 1 else [token.id for token in tokens])

    def encode_chunk(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isalpha():
            lowered = chunk.lower()
            return self.encode_word(chunk) if chunk == lowered else self.cache[lowered]
        if chunk[-1:] in punctuation and chunk[:-1].isalpha() and PLAIN_CHUNK.fullmatch(chunk):
            return self.cache[chunk[:-1]] + self.words[chunk[-1]]
        ids = []
        for place, part in enumerate(self.splitter.parts(chunk)):
            if place % 2:
                ids.append(self.pack([self.splitter.specials[part]]))
            else:
                ids.extend(map(self.words.__getitem__, self.splitter.words(part)))
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.cache.__getitem__, chunks(text)))


class WorkerEncoder:
    """Broadcast to give each worker one encoder, which it keeps across tasks and drops once it turns to other work."""

    def __init__(self, path: str):
        self.path = path

    @cached_property
    def ids(self) -> TokenIds:
        return TokenIds(self.path)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """``doc_id, start, doc_tokens, width, ids``: each document's ids and ``end_id``, in pieces of at most ``length``.

    ``width`` is the number of bytes of one id.  A null text counts as empty
    and so gives one piece holding ``end_id``.
    """

    shared = docs.sparkSession.sparkContext.broadcast(WorkerEncoder(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value.ids
        end, width = own.pack([end_id]), own.width
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = own.encode(text.as_py() or "") + end
                total = len(ids) // width
                rows.extend(
                    (doc_id, start, total, width, ids[start * width : (start + length) * width])
                    for start in range(0, total, length)
                )
                held += len(ids)
                if held > 8_000_000:
                    yield piece_batch(rows)
                    rows, held = [], 0
            if rows:
                yield piece_batch(rows)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, doc_tokens long, width int, ids binary"
    )


def piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "doc_tokens": pa.int64(), "width": pa.int32(), "ids": pa.binary()}
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())]
    return pa.RecordBatch.from_arrays(columns, list(kinds))


def in_random_groups(
    docs: DataFrame, pieces: DataFrame, pack: Callable[[pd.DataFrame, int], pd.DataFrame], schema: str
) -> DataFrame:
    """``pack(pieces, group)`` applied to randomised groups of about ``TEXT_PER_GROUP`` bytes of ``docs``.

    Pieces have a bounded length and their group depends on their content and
    place alone.  So a lost task packs the same pieces again, and no source,
    key or long text can fill a group.  ``doc_id`` is passed as Python objects,
    None included.
    """
    total = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    groups = max(1, round(total / TEXT_PER_GROUP))
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))
    kinds = pa.schema([(name, ARROW_KINDS[kind]) for name, kind in (column.split() for column in schema.split(", "))])

    def apply(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([(column, "ascending") for column in ("doc_id", "start", "ids")])
        frame = table.drop(["doc_id"]).to_pandas()
        frame["doc_id"] = np.array(table["doc_id"].to_pylist(), object)
        return pa.Table.from_pandas(pack(frame, int(key[0])), schema=kinds, preserve_index=False)

    return grouped.groupBy("group").applyInArrow(apply, schema)
