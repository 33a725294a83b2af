"""Documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

The join follows chosen paths.  Every set of shingles samples about one of its
tokens; sets that sampled the same token share a bucket.  Large buckets are
split again by further tokens, sampled anew for every bucket, and the sampling
is repeated in independent runs until a pair at the threshold is met with the
target probability, splits included.  The sets of a small bucket are all
compared, by exact intersection.  A large bucket of near copies is not split,
as its parts would take as many comparisons; it is compared block by block.

Texts with equal sets form one class and are compared once.  A pair that meets
in several buckets counts in the first of them, so the numbers of links are
exact for all pairs met.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, exp, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.frames import broadcast_counted, cut_lineage, read_table
from riskloom.llm.text_hashes import mixed, shingle_set

SIMILARITY = 0.8
TARGET_RECALL = 0.998
LARGE_BUCKET = 200
DEPTH = 3
SPLIT_TOKENS = 2.5
SKETCH_BITS = 16
SKETCH_SEEDS = np.random.default_rng(2026).integers(1, 2**63, SKETCH_BITS, dtype=np.uint64)
DRAWS_AT_ONCE = 1 << 17
# Two blocks of this many sets are compared at once, which takes some 110 MB.
BLOCK = 2_048
TOKENS_AT_ONCE = 1_024
ROWS_AT_ONCE = 256
ROWS_PER_TASK_GROUP = 2_000


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    Two sets at Jaccard similarity s share at least s times the tokens of the
    larger one.  Of these both sample 1 at the start and ``SPLIT_TOKENS`` * s at
    each split on average, and each shared sample leads to a bucket of its own,
    so the probability to stay together follows from the last split upwards.
    """
    together = 1.0
    for _ in range(DEPTH):
        together = 1 - exp(-SPLIT_TOKENS * similarity * together)
    return ceil(-log(1 - recall) / together)


def chosen(tokens: np.ndarray, seeds: np.ndarray, expected: float) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that a set samples under each seed, ``expected`` on average: places in ``seeds``, and bucket keys."""
    tokens, seeds = tokens.astype(np.uint64), mixed(seeds.astype(np.uint64))
    limit = np.uint64(min(2**64 - 1, int(2**64 * expected / max(len(tokens), 1))))
    places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    step = max(1, DRAWS_AT_ONCE // max(len(tokens), 1))
    for low in range(0, len(seeds), step):
        draws = mixed(tokens[None, :] ^ seeds[low : low + step, None])
        rows, columns = np.nonzero(draws <= limit)
        places.append(rows + low)
        keys.append(draws[rows, columns])
    return np.concatenate(places), np.concatenate(keys)


def sketch(tokens: np.ndarray) -> int:
    """One bit of each of ``SKETCH_BITS`` least hashes; two sets agree in a bit by more than chance as they are similar."""
    if not len(tokens):
        return 0
    return sum(int(mixed(tokens ^ seed).min() & np.uint64(1)) << bit for bit, seed in enumerate(SKETCH_SEEDS))


def set_name(tokens: np.ndarray) -> int:
    """One 64-bit hash for a whole set."""
    return int(mixed((tokens.sum(keepdims=True) + np.uint64(len(tokens))).astype(np.uint64)).view(np.int64)[0])


def signatures(docs: DataFrame, similarity: float, runs: int) -> DataFrame:
    """``doc_id``, the hash of its shingle set, the set's sketch and the buckets it starts in."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.arange(1, runs + 1)
        for batch in batches:
            ids, sketches, keys = [], [], []
            for text in batch.column(1):
                tokens = shingle_set(text.as_py() or "")
                ids.append(set_name(tokens))
                sketches.append(sketch(tokens))
                keys.append(chosen(tokens, seeds, 1 / similarity)[1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.int64()), pa.array(sketches, pa.int32()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "set_id", "sketch", "buckets"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, set_id long, sketch int, buckets array<long>")


def paths(tokens: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each split of the buckets ``keys``, and of their parts, takes a set: bucket and part."""
    parents, parts = [], []
    for _ in range(DEPTH):
        places, found = chosen(tokens, keys, SPLIT_TOKENS)
        parents.append(keys[places])
        parts.append(found)
        keys = found
    return np.concatenate(parents).view(np.int64), np.concatenate(parts).view(np.int64)


def token_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id, copies, tokens, parents, parts`` of the ``wanted`` representatives.

    ``tokens`` are 32-bit hashes; ``parents`` and ``parts`` say where each
    split of the set's ``crowded`` buckets takes it, so that splitting need not
    move whole sets.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [(shingle_set(t.as_py() or "") >> np.uint64(32)).astype("<u4") for t in batch.column(3)]
            steps = [paths(t, np.array(keys, np.int64).view(np.uint64)) for t, keys in zip(tokens, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array([t.tobytes() for t in tokens], pa.binary()),
                    *(pa.array([step[side] for step in steps], pa.list_(pa.int64())) for side in (0, 1)),
                ],
                ["set_id", "copies", "tokens", "parents", "parts"],
            )

    texts = docs.select("doc_id", "text").join(broadcast_counted(wanted), "doc_id")
    read_sets = texts.select("set_id", "copies", "crowded", "text").mapInArrow(
        read, "set_id long, copies long, tokens binary, parents array<long>, parts array<long>"
    )
    return read_sets.dropDuplicates(["set_id"])


def split_crowded(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``key, set_id`` with crowded buckets split by further tokens, ``DEPTH`` times at most."""
    leaves, crowded = [members.where("not crowded")], members.where("crowded")
    if not crowded.isEmpty():
        steps = cut_lineage(
            sets.where(F.size("parents") > 0).select("set_id", F.explode(F.arrays_zip("parents", "parts")).alias("step"))
            .select("set_id", F.col("step.parents").alias("key"), F.col("step.parts").alias("part"))
        )
        for _ in range(DEPTH):
            parts = crowded.select("key", "set_id", "sketch").join(steps, ["key", "set_id"])
            level = cut_lineage(with_sizes(cut_lineage(parts.select(F.col("part").alias("key"), "set_id", "sketch"))))
            leaves.append(level.where("not crowded"))
            crowded = level.where("crowded")
            if crowded.isEmpty():
                break
    return reduce(DataFrame.union, [part.select("key", "set_id", "sketch") for part in [*leaves, crowded]])


def with_sizes(members: DataFrame) -> DataFrame:
    """``members`` of buckets of two sets or more, with the bucket's size; equal buckets are kept once.

    A bucket is ``crowded`` if it is large and a split saves comparisons.  Its
    parts take ``SPLIT_TOKENS`` times the mean similarity of its sets as many
    comparisons as the whole; the sketches estimate that mean.
    """
    signs = [F.avg(F.when(F.col("sketch").bitwiseAND(1 << bit) > 0, 1.0).otherwise(-1.0)) for bit in range(SKETCH_BITS)]
    similarity = reduce(Column.__add__, [sign * sign for sign in signs]) / SKETCH_BITS
    buckets = members.groupBy("key").agg(
        F.count("*").alias("n"), F.bit_xor("set_id").alias("x"), F.bit_xor(F.xxhash64("set_id")).alias("y"),
        similarity.alias("similarity"),
    )
    distinct = buckets.where("n > 1").groupBy("n", "x", "y").agg(
        F.min(F.struct("key", ((F.col("n") > LARGE_BUCKET) & (F.col("similarity") * SPLIT_TOKENS < 1)).alias("crowded"))).alias("b")
    )
    return members.join(distinct.select("b.key", "n", "b.crowded"), "key").select("key", "set_id", "sketch", "n", "crowded")


def row_steps(size: int) -> list[slice]:
    """Slices of ``ROWS_AT_ONCE`` rows that cover ``size`` rows."""
    return [slice(low, low + ROWS_AT_ONCE) for low in range(0, size, ROWS_AT_ONCE)]


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of bounded slices of the incidence matrix.

    Only sums on and above the diagonal are computed, some rows at a time, so
    that no second matrix of all pairs is held; the rest mirrors them.
    """
    tokens = np.concatenate(sets)
    if not len(tokens):
        return np.zeros((len(sets), len(sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    number = np.cumsum(np.concatenate([[False], tokens[1:] != tokens[:-1]]))
    shared = np.bincount(number)[number] > 1
    owner, number = owner[shared], np.unique(number[shared], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, TOKENS_AT_ONCE):
        start, end = np.searchsorted(number, [low, low + TOKENS_AT_ONCE])
        incidence = np.zeros((len(sets), int(number[end - 1]) - low + 1), np.float32)
        incidence[owner[start:end], number[start:end] - low] = 1
        for rows in row_steps(len(sets)):
            out[rows, rows.start :] += incidence[rows] @ incidence[rows.start :].T
    for rows in row_steps(len(sets)):
        out[rows.stop :, rows] = out[rows, rows.stop :].T
    return out


def compare_bucket(frame: pd.DataFrame, key: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set in a bucket, copies counted, and the least set that links lead to within it."""
    sets = [np.frombuffer(t, "<u4") for t in frame["tokens"]]
    sizes = np.array([len(s) for s in sets], np.float32)
    common = overlaps(sets)
    parts = frame["part"].to_numpy()
    linked = np.empty(common.shape, bool)
    steps = row_steps(len(sets))
    for rows in steps:
        linked[rows] = common[rows] >= similarity * (sizes[rows, None] + sizes - common[rows]) - 1e-3
        if frame["across"].iloc[0]:
            linked[rows] &= parts[rows, None] != parts
    del common
    np.fill_diagonal(linked, False)
    ids = frame["set_id"].to_numpy()
    if not linked.any():
        return np.zeros(len(sets), np.int64), ids
    labels = np.argsort(np.argsort(ids))
    while True:
        near = [np.where(linked[rows], labels, len(sets)).min(axis=1) for rows in steps]
        least = np.minimum(labels, np.concatenate(near))
        if (least == labels).all():
            break
        labels = least
    earlier = [np.array(own, np.int64)[np.array(own) < key] for own in frame["keys"]]
    met = overlaps(earlier)
    copies = frame["copies"].to_numpy()
    links = [(linked[rows] & (met[rows] == 0)) @ copies for rows in steps]
    return np.concatenate(links), np.sort(ids)[labels]


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs`` (``doc_id``, ``text``).

    ``n_links`` counts the other rows at ``similarity`` or above, copies
    included.  ``class_id`` is the least ``doc_id`` that a chain of such links
    leads to.  Null and empty texts, and texts of blanks, are copies of each
    other.  Rows that share a ``doc_id`` count as separate copies.
    """
    return classified_rows(docs, similarity, recall).select("doc_id", "class_id", "n_links")


def classified_rows(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """The rows of ``similar_documents`` with their ``set_id``, and whether this set ``leads`` its class.

    One set leads each class; it holds a row with the least ``doc_id``.
    """
    signed = cut_lineage(signatures(docs, similarity, runs_needed(similarity, recall)))
    classes = signed.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch"),
        F.first("buckets").alias("buckets"),
    )
    starts = classes.select("set_id", "sketch", F.explode(F.array_distinct("buckets")).alias("key"))
    members = cut_lineage(with_sizes(starts))
    crowded = members.groupBy("set_id").agg(F.collect_list(F.when(F.col("crowded"), F.col("key"))).alias("crowded"))
    wanted = cut_lineage(crowded.join(classes.select("set_id", "doc_id", "copies"), "set_id"))
    sets = cut_lineage(token_sets(docs, wanted))
    leaves = cut_lineage(with_sizes(split_crowded(members, sets)))
    keys = leaves.groupBy("set_id").agg(F.collect_set("key").alias("keys"))
    blocks = F.ceil(F.col("n") / BLOCK)
    part = F.when(F.col("n") > 2 * BLOCK, F.pmod(F.xxhash64("set_id", "key"), blocks)).otherwise(F.lit(0))
    others = F.when(F.col("n") > 2 * BLOCK, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.lit(0).cast("long")))
    groups = max(1, leaves.count() // ROWS_PER_TASK_GROUP)
    placed = (
        leaves.withColumn("part", part.cast("long")).withColumn("other", F.explode(others))
        .select(
            "key", "set_id", "part", (F.col("part") != F.col("other")).alias("across"),
            F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        )
        .join(sets.select("set_id", "copies", "tokens").join(keys, "set_id"), "set_id")
        .withColumn("task_group", F.pmod(F.xxhash64("key", "low", "high"), F.lit(groups)))
    )

    def compare(table: pa.Table) -> pa.Table:
        found = []
        for (key, low, high), frame in table.to_pandas().groupby(["key", "low", "high"]):
            frame = frame.assign(across=low != high)
            if len(frame) > 1:
                links, roots = compare_bucket(frame, key, similarity)
                found.append(pd.DataFrame({"set_id": frame["set_id"], "links": links.astype("int64"), "root": roots}))
        out = pd.concat(found) if found else pd.DataFrame({"set_id": [], "links": [], "root": []})
        out = out[(out["links"] > 0) | (out["root"] != out["set_id"])]
        return pa.Table.from_pandas(out.astype("int64"), preserve_index=False)

    found = cut_lineage(placed.groupBy("task_group").applyInArrow(compare, "set_id long, links long, root long"))
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    linked = classes.drop("buckets", "sketch").join(links, "set_id", "left").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).withColumn("root", F.coalesce("root", "set_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "set_id"))
    least = linked.groupBy("root").agg(first.alias("first"))
    described = linked.join(least, "root").select(
        "set_id", F.col("first.doc_id").alias("class_id"), (F.col("first.set_id") == F.col("set_id")).alias("leads"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.select("doc_id", "set_id").join(described, "set_id")


def one_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs``, all columns kept, with exactly one row of each class: one with the least ``doc_id``.

    Rows that share a ``doc_id`` are told apart by their texts.
    """
    kept = F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    ids = cut_lineage(
        classified_rows(docs, similarity, TARGET_RECALL).groupBy(F.col("doc_id").alias("_id"))
        .agg(F.count("*").alias("n"), F.collect_set(F.when(kept, F.col("set_id"))).alias("_sets"))
        .where("n > 1 OR size(_sets) = 0")
    )
    same_id = F.col("doc_id").eqNullSafe(F.col("_id"))
    single = docs.join(broadcast_counted(ids.select("_id")), same_id, "left_anti")
    shared = ids.where("size(_sets) > 0").select("_id", "_sets")
    if shared.isEmpty():
        return single

    @F.pandas_udf("long")
    def name(texts: pd.Series) -> pd.Series:
        return pd.Series([set_name(shingle_set(text or "")) for text in texts], dtype="int64")

    rows = docs.join(broadcast_counted(shared), same_id).withColumn("_set", name("text")).where(F.array_contains("_sets", F.col("_set")))
    place = F.row_number().over(Window.partitionBy("_id", "_set").orderBy("text"))
    return single.union(rows.withColumn("_place", place).where("_place = 1").select(*docs.columns))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, and its number of links."""
    return similar_documents(read_table(spark, root, "documents"))
