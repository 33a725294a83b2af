"""Toxicity by the votes of the most similar labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all their
whole words, letter case aside.  A word's weight is also multiplied by the
squared log odds between toxic and clean examples, so that texts meet through
words that tell the two apart rather than through their topic.

Labelled examples, a bounded sample, form an inverted index with the largest
weight of every word in every block of examples; blocks whose bound cannot
reach the nearest ones found so far are never opened.  Neighbours vote in
proportion to their similarity, beside a small weight for the share of toxic
examples.

Document frequencies come from all documents.  Null and empty texts, and those
without any word of an example, get the share of toxic examples; so do all
texts when the labels are of one kind.  Without labels every score is 0.
Repeated rows are scored alike, a null id stays null, and an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import read_table
from riskloom.llm.labels import held_out, labelled_sample
from riskloom.llm.text_hashes import SubstringHashes

SAMPLE_SIZE = 12_000
NEIGHBOURS = 15
BLOCK = 32
PRIOR_WEIGHT = 0.3
# Blocks that are opened first, and what the words left out of the bounds may add to a cosine.
FIRST_BLOCKS = 16
SLACK = 0.02
ROWS_AT_ONCE = 500
ROUNDING = 1e-6
# Examples of each kind that a word is assumed to have had beforehand, at the average share.
SMOOTHING = 4.0
# Words are made of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct words of a text, and how often each occurs."""
    hashes = SubstringHashes((text or "").lower().encode("utf-8", "replace"))
    apart = np.ones(len(hashes.bytes) + 2, bool)
    apart[1:-1] = BETWEEN_WORDS[hashes.bytes]
    edges = np.flatnonzero(apart[1:] != apart[:-1])
    return np.unique(hashes.between(edges[::2], edges[1::2]), return_counts=True)


def known_counts(text: str | None, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted array ``words`` of a text's words, and their counts; other words are left out."""
    found, counts = word_counts(text)
    places = np.searchsorted(words, found)
    known = places < len(words)
    known[known] = words[places[known]] == found[known]
    return places[known], counts[known]


def document_frequencies(docs: DataFrame, words: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that hold each word."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            held[-1] += batch.num_rows
            for text in batch.column(0):
                held[known_counts(text.as_py(), shared.value)[0]] += 1
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["word", "n"])

    sums = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(words) + 1, np.int64)
    held[sums["word"].to_numpy()] = sums["n"].to_numpy()
    return int(held[-1]), held[:-1]


def log_odds(words: np.ndarray, toxic: np.ndarray, size: int, labels: np.ndarray) -> np.ndarray:
    """How much likelier toxic examples are to hold each of ``size`` words than clean ones.

    ``words`` and ``toxic`` name the word and the label of every pair of an
    example and a word in it.  All values are 0 if the labels are of one kind.
    """
    bad = int(labels.sum())
    good = len(labels) - bad
    if not bad or not good:
        return np.zeros(size)
    share = bad / len(labels)
    in_bad = np.bincount(words, toxic, minlength=size)
    in_good = np.bincount(words, minlength=size) - in_bad
    return np.log((in_bad + SMOOTHING * share) / (bad + SMOOTHING)) - np.log(
        (in_good + SMOOTHING * (1 - share)) / (good + SMOOTHING)
    )


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one span after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class ExampleIndex:
    """Unit vectors of the examples, with the largest weight of each word in each block of them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, words: np.ndarray, counts: np.ndarray, idf: np.ndarray):
        """``sizes`` holds each example's number of distinct words; ``words`` and ``counts`` list these in turn."""
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        self.prior = float(labels.mean()) if len(labels) else 0.0
        self.weight = idf * log_odds(words, labels[owner], len(idf), labels) ** 2
        weights = (1 + np.log(counts)) * self.weight[words]
        norm = np.sqrt(np.bincount(owner, weights**2, minlength=len(ids)))
        used = weights > 0
        owner, words, weights = owner[used], words[used], weights[used]
        weights /= norm[owner]
        weights = weights.astype(np.float32)

        # Common words get low numbers, which keeps the entries that searches touch close together.
        self.number = np.empty(len(idf), np.int32)
        self.number[np.argsort(-np.bincount(words, minlength=len(idf)), kind="stable")] = np.arange(len(idf))
        words = self.number[words]

        order = self.by_heaviest_word(ids, owner, words, weights)
        place = np.zeros(len(ids), np.int32)
        place[order] = np.arange(len(order))
        self.ids, self.labels = ids[order], labels[order].astype(float)

        owner = place[owner]
        by_place = np.lexsort((words, owner))
        owner, self.word, self.unit = owner[by_place], words[by_place], weights[by_place]
        del by_place, words, weights, used
        self.starts = np.searchsorted(owner, np.arange(len(order) + 1))
        self.blocks = -(-len(order) // BLOCK)
        self.query = np.zeros(len(idf), np.float32)
        self.add_postings(owner)

    @staticmethod
    def by_heaviest_word(ids: np.ndarray, owner: np.ndarray, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Examples that hold a word, those with the same heaviest one side by side, which keeps the bounds of blocks tight."""
        heaviest = np.full(len(ids), -1)
        rising = np.lexsort((weights, owner))
        heaviest[owner[rising]] = words[rising]
        order = np.lexsort((ids, heaviest))
        return order[heaviest[order] >= 0]

    def add_postings(self, owner: np.ndarray) -> None:
        """Postings in order of word and block; a cell holds those of one word in one block."""
        by_word = np.argsort(self.word, kind="stable")
        word, self.holder, self.held_weight = self.word[by_word], owner[by_word], self.unit[by_word]
        del by_word
        block = self.holder // BLOCK
        starts = np.flatnonzero((np.diff(word, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        self.cell_starts = np.append(starts, len(word)).astype(np.int32)
        self.cell_block = block[starts]
        self.most = np.maximum.reduceat(self.held_weight, starts) if len(starts) else self.unit
        self.word_cells = np.searchsorted(word[starts], np.arange(len(self.weight) + 1))
        self.most_anywhere = np.zeros(len(self.weight), np.float32)
        known = np.flatnonzero(np.diff(self.word_cells))
        if len(known):
            self.most_anywhere[known] = np.maximum.reduceat(self.most, self.word_cells[known])

    def nearest(self, words: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and places of the ``k`` most similar examples that share a word; smaller ids first among equals."""
        query = (1 + np.log(counts)) * self.weight[words]
        words, query = self.number[words[query > 0]], query[query > 0]
        if not len(words):
            return np.zeros(0), np.zeros(0, np.int64)
        query /= np.sqrt(query @ query)
        found = self.candidates(words, query, k, SLACK)
        if found is None:
            found = self.candidates(words, query, k, 0.0)
        self.query[words] = query
        sizes = self.starts[found + 1] - self.starts[found]
        at = spans(self.starts[found], sizes)
        scores = np.add.reduceat(self.unit[at] * self.query[self.word[at]], np.cumsum(sizes) - sizes)
        self.query[words] = 0
        order = np.lexsort((self.ids[found], -scores))[:k]
        return scores[order].astype(float), found[order]

    def candidates(self, words: np.ndarray, query: np.ndarray, k: int, slack: float) -> np.ndarray | None:
        """Places of all examples that can be among the ``k`` most similar.

        Words that together add at most ``slack`` to any cosine are not looked
        up; the bounds allow for them.  None if that leaves too little to go by.
        """
        most = query * self.most_anywhere[words]
        rising = np.argsort(most)
        looked_up = rising[np.cumsum(most[rising]) > slack]
        words, query = words[looked_up], query[looked_up]
        held = self.word_cells[words + 1] - self.word_cells[words]
        cells, query = spans(self.word_cells[words], held), np.repeat(query, held)
        block = self.cell_block[cells]
        bounds = np.bincount(block, self.most[cells] * query, minlength=self.blocks)

        def partial_scores(opened: np.ndarray) -> np.ndarray:
            within = np.flatnonzero(opened[block])
            first = self.cell_starts[cells[within]]
            sizes = self.cell_starts[cells[within] + 1] - first
            at = spans(first, sizes)
            return np.bincount(self.holder[at], self.held_weight[at] * np.repeat(query[within], sizes), len(self.ids))

        def kth(values: np.ndarray, k: int) -> float:
            values = values[values > 0]
            return np.partition(values, -k)[-k] if len(values) >= k else 0.0

        # The most promising blocks give a cosine to beat; blocks that cannot reach it stay closed.
        to_beat = kth(partial_scores(bounds >= kth(bounds, FIRST_BLOCKS)), k)
        if slack and to_beat <= 2 * slack:
            return None
        scores = partial_scores(bounds >= to_beat - slack - ROUNDING)
        return np.flatnonzero((scores > 0) & (scores >= kth(scores, k) - slack - ROUNDING))

    def vote(self, words: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """Score between 0 and 1, and the ids of the examples it rests on."""
        near, places = self.nearest(words, counts)
        score = (near @ self.labels[places] + PRIOR_WEIGHT * self.prior) / (near.sum() + PRIOR_WEIGHT)
        return min(1.0, float(score)), self.ids[places].tolist()


def index_examples(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_size: int = SAMPLE_SIZE) -> tuple[np.ndarray, ExampleIndex]:
    """The hashes of all words in at most ``sample_size`` labelled examples, and the index of these."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_counts(text.as_py()) for text in batch.column(2)]
            lists = [
                pa.array([words.astype(np.int64) for words, _ in found], pa.list_(pa.int64())),
                pa.array([counts.astype(np.int32) for _, counts in found], pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["doc_id", "label", "words", "counts"])

    sample = labelled_sample(docs, labels, label, sample_size).select("doc_id", "label", "text")
    rows = sample.mapInArrow(read, "doc_id long, label int, words array<long>, counts array<int>").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
    ids, kinds = rows["doc_id"].to_numpy(), rows["label"].to_numpy()
    sizes = rows["words"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    hashes, counts = (rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("words", "counts"))
    hashes = hashes.view(np.uint64)
    words = np.unique(hashes)
    places = np.searchsorted(words, hashes).astype(np.int32)
    # The hashes take more memory than the index that is built without them.
    del rows, hashes
    total, held = document_frequencies(docs, words)
    idf = np.log((total + 1) / (held + 1)) + 1
    return words, ExampleIndex(ids, kinds, sizes, places, counts, idf)


def score_toxicity(docs: DataFrame, words: np.ndarray, index: ExampleIndex) -> DataFrame:
    """``doc_id``, ``score`` and ``evidence`` (ids of the nearest examples) of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((words, index))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, examples = shared.value
        for batch in batches:
            votes = [examples.vote(*known_counts(text.as_py(), known)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([s for s, _ in votes], pa.float64()),
                    pa.array([e for _, e in votes], pa.list_(pa.int64())),
                ],
                ["doc_id", "score", "evidence"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, evidence array<long>")


def without_toxic(docs: DataFrame, words: np.ndarray, index: ExampleIndex, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns kept, that score below ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast((words, index))
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, examples = shared.value
        for batch in batches:
            # Whole rows go back, so they go back in small parts.
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                clean = [examples.vote(*known_counts(text.as_py(), known))[0] < limit for text in part.column(place)]
                yield part.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels stays unseen, so results can be checked on it."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    words, index = index_examples(docs, labels.where(~held_out("doc_id", 5, 0)))
    return score_toxicity(docs, words, index).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence",
    )
