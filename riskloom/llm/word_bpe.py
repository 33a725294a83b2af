"""Splitting texts into the pieces that a word-level BPE tokenizer merges.

White space ends a word for these tokenizers, so the tokens of a text are the
tokens of its blank-separated chunks, one after the other.  Chunks repeat a
lot; each Python worker keeps a bounded cache of what it has worked out.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

# Chunks of these characters need no Unicode normalisation beyond lower case.
PLAIN_CHUNK = regex.compile("[!-~¡-¬®-į]+")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ChunkCache(dict):
    """chunk -> ``work(chunk)``, emptied whenever it holds ``capacity`` entries."""

    def __init__(self, work: Callable, capacity: int):
        super().__init__()
        self.work, self.capacity = work, capacity

    def __missing__(self, chunk: str):
        if len(self) >= self.capacity:
            self.clear()
        value = self[chunk] = self.work(chunk)
        return value


class WordSplitter:
    """Chunks of text to byte-level words, as a tokenizer file prescribes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.suffix = spec["model"].get("end_of_word_suffix") or ""
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()
        self.letters = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0x130)}

    def parts(self, chunk: str) -> list[str]:
        """Plain stretches at even places, special tokens at odd ones."""
        return self.special_pattern.split(chunk) if self.specials and "<" in chunk else [chunk]

    def words(self, stretch: str) -> list[str]:
        """The byte-level words of a stretch that holds no special token."""
        if PLAIN_CHUNK.fullmatch(stretch):
            lowered = stretch.lower()
            found = [lowered] if lowered.isalpha() else self.pattern.findall(lowered)
            return found if lowered.isascii() else [w.translate(self.letters) for w in found]
        normal = self.tokenizer.normalizer.normalize_str(stretch)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]


def chunks(text: str) -> list[str]:
    """Blank-separated chunks; other white space is left to the splitter."""
    return text.replace("\n", " ").split(" ")
