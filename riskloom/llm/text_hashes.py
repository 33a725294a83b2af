"""Vectorised hashes of the words, shingles and substrings of one text.

A text's prefix sums of byte values times powers of an odd base give the hash
of any substring in constant time, modulo 2**64.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
SHINGLE = 5
VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED = VALUES.copy()
FOLDED[ord("A") : ord("Z") + 1] = VALUES[ord("a") : ord("z") + 1]
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
SHINGLE_WEIGHTS = np.random.default_rng(2025).integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def powers_of(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Powers:
    """Powers of the base and of its inverse, grown as longer texts come."""

    up = powers_of(BASE, 1 << 16)
    down = powers_of(pow(BASE, -1, 1 << 64), 1 << 16)

    @classmethod
    def upto(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(cls.up):
            longer = 1 << size.bit_length()
            cls.up, cls.down = powers_of(BASE, longer), powers_of(pow(BASE, -1, 1 << 64), longer)
        return cls.up, cls.down


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class SubstringHashes:
    """Hashes of the substrings of a byte string."""

    def __init__(self, raw: bytes, values: np.ndarray = VALUES):
        self.bytes = np.frombuffer(raw, np.uint8)
        up, self.down = Powers.upto(len(raw) + 1)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(values[self.bytes] * up[: len(raw)], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def all_of_length(self, length: int) -> np.ndarray:
        """The hash of the substring that starts at each position."""
        n = len(self.bytes) - length + 1
        return mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct hashes of five words in a row, letter case aside; one hash for a shorter text."""
    hashes = SubstringHashes(text.encode("utf-8", "replace"), FOLDED)
    blank = np.ones(len(hashes.bytes) + 2, bool)
    blank[1:-1] = BLANK[hashes.bytes]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    words = hashes.between(edges[::2], edges[1::2])
    if not len(words):
        return words
    if len(words) < SHINGLE:
        return mixed((words * SHINGLE_WEIGHTS[: len(words)]).sum(keepdims=True))
    n = len(words) - SHINGLE + 1
    return np.unique(mixed(sum(words[i : i + n] * weight for i, weight in enumerate(SHINGLE_WEIGHTS))))
