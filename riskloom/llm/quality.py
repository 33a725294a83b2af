"""Text quality as a Bradley-Terry ranking learned from preference pairs.

A good labelled text is preferred over a poor one.  The model gives every text
a strength, a weighted sum of its shape features, such that the logistic loss
on the differences of strengths is least over all pairs of a good and a poor
labelled text.  The threshold that turns strengths into scores leaves as many
labelled texts below it as are poor.

The pairs are never listed.  The loss of a pair is a smooth function of two
strengths, so it is read off a fine grid: each text is shared out among the
four grid points around its strength, as cubic interpolation does, and sums
over the texts at each point stand for sums over all pairs.

Empty and null texts have all features at 0 and are scored like any others.
Labels of one kind only give no pairs; every text then gets the share of good
labels as its score, or 0.5 without any label.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import broadcast_counted, cut_lineage, read_table
from riskloom.llm.labels import held_out

RIDGE = 1e-2
# Distance of grid points; the interpolated loss is then off by about 1e-5.
STEP = 0.25
CELLS = 1_000

UPPER = np.arange(ord("A"), ord("Z") + 1)
LOWER = np.arange(ord("a"), ord("z") + 1)
DIGITS = np.arange(ord("0"), ord("9") + 1)
STOPS = np.frombuffer(b".,;:!?'\"()-", np.uint8)
BLANKS = np.frombuffer(b" \t\n\r", np.uint8)
N_FEATURES = 16


def shape_features(text: str) -> list[float]:
    """Length, vocabulary, repetition and character classes of one whole text."""
    words = text.split()
    if not words:
        return [0.0] * N_FEATURES
    raw = text.encode("utf-8", "replace")
    bytes_of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    counts = Counter(words)
    lines = text.split("\n")
    upper, lower, digits = (float(bytes_of[kind].sum()) for kind in (UPPER, LOWER, DIGITS))
    stops, blanks, other = float(bytes_of[STOPS].sum()), float(bytes_of[BLANKS].sum()), float(bytes_of[128:].sum())
    n = len(words)
    return [
        np.log1p(n),
        len(text) / n / 10,
        np.log1p(len(counts)) / np.log1p(n),
        max(counts.values()) / n,
        upper,
        lower,
        digits,
        stops,
        blanks,
        other,
        1 - upper - lower - digits - stops - blanks - other,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
        sum(c for w, c in counts.items() if len(w) == 1) / n,
        sum(c for w, c in counts.items() if w[-1] in ".!?") / n,
    ]


@dataclass(frozen=True)
class Ranking:
    """Strength = features . weights; the score is 0.5 at the threshold."""

    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights - self.threshold, -50, 50)))


def grid_sums(rows: DataFrame, weights: np.ndarray, scale: np.ndarray) -> pd.DataFrame:
    """Number, sums and products of the scaled features of the texts at each grid point, by ``good`` and ``point``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pd.DataFrame()
        for batch in batches:
            good = batch.column(0).to_numpy(zero_copy_only=False)
            features = batch.column(1).flatten().to_numpy().reshape(-1, N_FEATURES) / scale
            place = features @ weights / STEP
            point = np.floor(place).astype(np.int64)
            t = place - point
            with_one = np.column_stack([np.ones(len(t)), features])
            products = (with_one[:, :, None] * with_one[:, None, :]).reshape(len(t), -1)
            shares = (-t * (t - 1) * (t - 2) / 6, (t + 1) * (t - 1) * (t - 2) / 2, -(t + 1) * t * (t - 2) / 2, (t + 1) * t * (t - 1) / 6)
            for offset, share in enumerate(shares, -1):
                keys = [pd.Series(good, name="good"), pd.Series(point + offset, name="point")]
                total = plus(total, pd.DataFrame(products * share[:, None]).groupby(keys).sum())
        if len(total):
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], ["sums"])

    return rows.mapInArrow(add, "sums binary").rdd.map(lambda row: pickle.loads(row["sums"])).treeReduce(plus)


def plus(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    return a.add(b, fill_value=0) if len(a) else b


def newton_step(sums: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    """The change of ``weights`` that lowers the mean loss of all pairs, given the sums at each grid point."""
    size = len(weights) + 1
    good, poor = (sums.loc[kind].to_numpy().reshape(-1, size, size) for kind in (True, False))
    gaps = STEP * np.subtract.outer(sums.loc[True].index.to_numpy(), sums.loc[False].index.to_numpy())
    wrong = 1 / (1 + np.exp(np.clip(gaps, -50, 50)))
    curved = wrong * (1 - wrong)
    n_good, n_poor = good[:, 0, 0], poor[:, 0, 0]
    x_good, x_poor = good[:, 0, 1:], poor[:, 0, 1:]
    n_pairs = n_good.sum() * n_poor.sum()
    slope = (x_good.T @ (wrong @ n_poor) - x_poor.T @ (n_good @ wrong)) / n_pairs - RIDGE * weights
    crossed = x_good.T @ curved @ x_poor
    squares = np.tensordot(curved @ n_poor, good[:, 1:, 1:], 1) + np.tensordot(n_good @ curved, poor[:, 1:, 1:], 1)
    return np.linalg.solve((squares - crossed - crossed.T) / n_pairs + RIDGE * np.eye(len(weights)), slope)


def middle_above(values: DataFrame, rank: int) -> float:
    """The middle between the ``rank``-th and the next of the sorted ``value``s, found by counting in ever smaller ranges."""
    value = F.col("value")
    low, high = values.agg(F.min(value), F.max(value)).first()
    upto = values.count() if low == high else 0
    while low < high:
        cell = F.floor((value - low) / (high - low) * CELLS).alias("cell")
        counts = values.where(value.between(low, high)).groupBy(cell).agg(F.count("*"), F.min(value), F.max(value)).collect()
        below = upto
        for _, n, low, high in sorted(counts):
            upto = below + n
            if upto >= rank:
                break
            below = upto
        if low < high:
            upto = below
    above = low if upto > rank else values.where(value > low).agg(F.min(value)).first()[0]
    return (low + above) / 2


def fit_ranking(rows: DataFrame) -> Ranking:
    """Bradley-Terry strengths by Newton steps on the logistic loss of all pairs; ``rows`` hold ``good`` and ``features``."""
    spread = [F.stddev_pop(F.col("features")[i]) for i in range(N_FEATURES)]
    n, n_good, *spread = rows.agg(F.count("*"), F.count_if("good"), *spread).first()
    if n_good in (0, n):
        share = float(np.clip(n_good / n, 0.01, 0.99)) if n else 0.5
        return Ranking(np.zeros(N_FEATURES), -float(np.log(share / (1 - share))))
    scale = np.array(spread) + 1e-6
    weights = np.zeros(N_FEATURES)
    for _ in range(25):
        step = newton_step(grid_sums(rows, weights, scale), weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    weights /= scale
    strength = sum((F.col("features")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    return Ranking(weights, middle_above(rows.select(strength.alias("value")), n - n_good))


def with_features(docs: DataFrame, *kept: str) -> DataFrame:
    """The ``kept`` columns of ``docs`` and the shape features of ``text``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shape_features(text.as_py() or "") for text in batch.column(len(kept))]
            column = pa.array(rows, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], [*kept, "features"])

    kinds = [f"{name} {docs.schema[name].dataType.simpleString()}" for name in kept]
    return docs.select(*kept, "text").mapInArrow(extract, ", ".join([*kinds, "features array<double>"]))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Ranking:
    """The ranking learned from all labelled documents; a null label counts as none."""
    known = labels.where(F.col(label).isNotNull()).select(
        F.col("doc_id").alias("labelled_id"), (F.col(label).cast("int") == 1).alias("good")
    )
    texts = docs.join(broadcast_counted(known), docs["doc_id"] == F.col("labelled_id")).select("good", "text")
    return fit_ranking(cut_lineage(with_features(texts, "good")))


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shape_features(text.as_py() or "") for text in batch.column(1)]
            scores = ranking.scores(np.array(rows, float).reshape(len(rows), N_FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the labels stays unseen, so results can be checked on it."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    ranking = fit_quality(docs, labels.where(~held_out("doc_id", 3, 1)))
    return score_quality(docs, ranking).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
