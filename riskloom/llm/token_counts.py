"""Exact token counts of whole texts, without producing token ids.

A word's token count is its number of symbols minus the number of merges that
byte-pair encoding makes in it.  The symbols form a linked list; a heap yields
the adjacent pair of lowest merge rank, leftmost first, until no pair can be
merged.  Texts never leave their partition, so the job is one narrow stage.

Null texts count as empty, and empty texts have 0 tokens.  Repeated rows are
counted row by row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import read_table
from riskloom.llm.word_bpe import ChunkCache, WordSplitter, chunks

CACHED_CHUNKS = 700_000
CACHED_WORDS = 300_000
TOKEN_LIMIT = 2048


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when no adjacent pair of ``symbols`` has a rank."""
    size = len(symbols)
    after = [*range(1, size), -1]
    before = [*range(-1, size - 1)]
    rank_at = [ranks.get(pair, -1) for pair in zip(symbols, symbols[1:])]
    rank_at.append(-1)
    heap = [(rank, i) for i, rank in enumerate(rank_at) if rank >= 0]
    if not heap:
        return size
    heapify(heap)
    left = size
    while heap:
        rank, i = heappop(heap)
        if rank_at[i] != rank:
            continue
        gone = after[i]
        symbols[i] += symbols[gone]
        rank_at[gone] = -1
        left -= 1
        follower = after[i] = after[gone]
        rank_at[i] = -1
        if follower >= 0:
            before[follower] = i
            new = ranks.get((symbols[i], symbols[follower]), -1)
            if new >= 0:
                rank_at[i] = new
                heappush(heap, (new, i))
        leader = before[i]
        if leader >= 0:
            new = rank_at[leader] = ranks.get((symbols[leader], symbols[i]), -1)
            if new >= 0:
                heappush(heap, (new, leader))
    return left


class TokenCounter:
    """Token counts of texts under one tokenizer file."""

    def __init__(self, path: str):
        self.splitter = WordSplitter(path)
        self.ranks = {pair: rank for rank, pair in enumerate(self.splitter.merges)}
        self.cache = ChunkCache(self.count_chunk, CACHED_CHUNKS)
        self.words = ChunkCache(self.count_word, CACHED_WORDS)

    def count_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self.splitter.suffix
        return merged_length(symbols, self.ranks)

    def count_chunk(self, chunk: str) -> int:
        total = 0
        for place, part in enumerate(self.splitter.parts(chunk)):
            if place % 2:
                total += 1
            else:
                total += sum(map(self.words.__getitem__, self.splitter.words(part)))
        return total

    def count(self, text: str) -> int:
        return sum(map(self.cache.__getitem__, chunks(text)))


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    """One counter per worker, kept across its tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(tokenizer)
        for batch in batches:
            counts = [own.count(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["key", "n_bytes", "n_tokens"]
            )

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), size.alias("n_bytes"))
    kind = docs.schema[key].dataType.simpleString()
    counted = rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds the context of 2,048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(read_table(spark, root, "documents"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
