"""Training-ready id matrices by best-fit-decreasing packing.

Each output row is one line of a packed matrix: ``length`` token ids, the
cumulative lengths of the segments in it, and positions that start again at 0
with every segment, as attention kernels for packed sequences expect.  A
segment goes into the sequence whose free room fits it most tightly; a segment
tree over the possible amounts of free room finds the smallest sufficient one.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.frames import read_table
from riskloom.llm.token_pieces import in_random_groups, token_pieces

SEQUENCE_LENGTH = 4096
END_ID = 2
COLUMNS = ["sequence_id", "input_ids", "position_ids", "cumulative_lengths", "doc_ids", "doc_starts"]
KINDS = ["long", "array<int>", "array<int>", "array<int>", "array<long>", "array<long>"]


class RoomSearch:
    """Segment tree over amounts of free room: which are on offer at least once."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.offers = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(room + 1)]

    def add(self, room: int, own: int) -> None:
        self.bins[room].append(own)
        self.change(room, 1)

    def change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.offers[node] += by
            node //= 2

    def tightest(self, size: int) -> tuple[int, int] | None:
        """``(room, bin)`` of the least free room that holds ``size``; that bin is taken out."""
        node = self.leaves + size
        while not self.offers[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.offers[2 * node] else 2 * node + 1
        room = node - self.leaves
        self.change(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(sizes: np.ndarray, room: int) -> list[list[int]]:
    """The members of each bin, in the order they were placed."""
    search, bins = RoomSearch(room), []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        free, own = search.tightest(size) or (room, len(bins))
        if own == len(bins):
            bins.append([])
        bins[own].append(i)
        search.add(free - size, own)
    return bins


def packed_matrix(
    docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID, pad_id: int = 0
) -> DataFrame:
    """Packed rows of ``length`` ids from ``docs`` (``doc_id``, ``text``).

    ``cumulative_lengths`` starts with 0 and ends with the number of real ids;
    what follows in ``input_ids`` is ``pad_id``, at positions counted from 0.
    ``doc_ids`` and ``doc_starts`` say which document each segment is from and
    where it begins there, so every document can be put together again.  Null
    texts count as empty and give their end token; an empty table gives no rows.
    Rows without a ``doc_id``, and rows that repeat one, are packed like any others.
    """

    def pack(frame: pd.DataFrame, group: int) -> pd.DataFrame:
        ids = [np.frombuffer(b, f"<u{w}") for b, w in zip(frame["ids"], frame["width"])]
        sizes = np.array([len(x) for x in ids], np.int64)
        doc_id, start = frame["doc_id"].to_numpy(), frame["start"].to_numpy()
        rows = []
        for n, members in enumerate(best_fit_decreasing(sizes, length)):
            ends = np.cumsum([0, *sizes[members]])
            line = np.full(length, pad_id, np.int32)
            line[: ends[-1]] = np.concatenate([ids[m] for m in members])
            begun = np.zeros(length, np.int32)
            begun[ends[ends < length]] = ends[ends < length]
            position = np.arange(length, dtype=np.int32) - np.maximum.accumulate(begun)
            rows.append(((group << 32) + n, line, position, ends.astype(np.int32), doc_id[members], start[members]))
        return pd.DataFrame(rows, columns=COLUMNS)

    return in_random_groups(docs, token_pieces(docs, tokenizer, end_id, length), pack, ", ".join(map(" ".join, zip(COLUMNS, KINDS))))


def document_matrix(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as packed rows of 4,096 token ids with segment lengths and positions."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_matrix(read_table(spark, root, "documents"), tokenizer)
