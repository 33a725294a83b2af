"""Packing documents into training sequences by first-fit decreasing.

Documents are dealt to randomised groups that are packed independently.  In a
group the pieces are placed longest first, each into the first sequence with
room for it; a tournament tree over the sequences' free room finds that one in
logarithmic time.  The few sequences that stay clearly underfull are poured
out and cut again at powers of two, lengths at which a sequence needs no
padding.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import read_table
from riskloom.llm.token_pieces import in_random_groups, token_pieces

SEQUENCE_LENGTH = 4096
END_ID = 2
PACKED = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


class RoomTree:
    """Tournament tree whose inner nodes hold the most free room below them."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """The first bin with ``size`` free, which is then used up there."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        most[node] -= size
        place = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return place


def first_fit_decreasing(sizes: np.ndarray, room: int) -> np.ndarray:
    """The bin of each size; no bin exceeds ``room``."""
    tree = RoomTree(len(sizes), room)
    bins = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        bins[i] = tree.take(int(sizes[i]))
    return bins


def power_lengths(total: int, room: int) -> list[int]:
    """Sequence lengths, all powers of two or ``room``, that sum to ``total``."""
    lengths = [room] * (total // room)
    rest = total % room
    return lengths + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def place_pieces(sizes: np.ndarray, room: int, slack: int) -> list[tuple[int, int, int, int, int]]:
    """``(piece, first, length, sequence, offset)`` for every part of every piece.

    Sequences with more than ``slack`` free are poured into lengths that are
    powers of two, which may cut their pieces.
    """
    bins = first_fit_decreasing(sizes, room)
    filled = np.bincount(bins, sizes, minlength=1).astype(np.int64)
    loose = room - filled > slack
    placed, offsets = [], np.zeros(len(filled), np.int64)
    poured = []
    for piece, (size, own) in enumerate(zip(sizes.tolist(), bins.tolist())):
        if loose[own]:
            poured.append(piece)
        else:
            placed.append((piece, 0, size, own, int(offsets[own])))
            offsets[own] += size
    lengths = power_lengths(int(sizes[poured].sum()), room)
    sequence, offset, left = len(filled), 0, 0
    for piece in poured:
        first, size = 0, int(sizes[piece])
        while first < size:
            if not left:
                left, offset, sequence = lengths.pop(0), 0, sequence + 1
            part = min(left, size - first)
            placed.append((piece, first, part, sequence, offset))
            first, offset, left = first + part, offset + part, left - part
    return placed


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID, slack: int = 32
) -> DataFrame:
    """One row per placed piece of ``docs`` (``doc_id``, ``text``), with its ids as unsigned 32-bit integers.

    Null texts count as empty and give their end token; an empty table gives
    no rows.  Rows that repeat a ``doc_id``, or have none, are packed like any others.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def pack(frame: pd.DataFrame, group: int) -> pd.DataFrame:
        ids = [np.frombuffer(b, f"<u{w}") for b, w in zip(frame["ids"], frame["width"])]
        sizes = np.array([len(x) for x in ids], np.int64)
        piece, first, size, sequence, offset = map(np.array, zip(*place_pieces(sizes, length, slack)))
        parts = [ids[p][f : f + n].astype("<u4").tobytes() for p, f, n in zip(piece, first, size)]
        return pd.DataFrame(
            {
                "doc_id": frame["doc_id"].to_numpy()[piece], "start": frame["start"].to_numpy()[piece] + first,
                "length": size, "doc_tokens": frame["doc_tokens"].to_numpy()[piece],
                "sequence_id": (group << 32) + sequence, "offset": offset, "ids": parts,
            }
        )

    return in_random_groups(docs, token_pieces(docs, tokenizer, end_id, length), pack, PACKED)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, root, "documents"), tokenizer)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
