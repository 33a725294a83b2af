"""A manifest that proves each record's place in a dataset by a tree of digests.

The records of each group, in order, are the leaves of a tree; every eight
neighbouring nodes have one parent, whose digest covers theirs.  The groups'
trees end in ``subroot`` digests, which are the leaves of one last tree with
the digest ``root``.  A record comes with the digests beside its path to the
root, so its holder can check it against the root alone.

The tree is worked through forwards and then backwards.  Going up, each digest
is a message to its parent's label, and a priority queue hands the messages
out in the order of labels: within a block of 512 neighbours a heap, between
blocks Spark's sorted shuffle, which spills to disk.  Going down in reverse,
each parent hands its children the part of the proof that lies above them.
Texts are never shuffled, only digests.

Null groups and null order values come first.  Repeated records are leaves of
their own, next to each other.  An empty table gives no rows.  Other columns
pass through unless they are named like a result.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.frames import broadcast_counted, cut_lineage

RUN = 8
BLOCK_HEIGHT = 3
BLOCK = RUN**BLOCK_HEIGHT
POSITION_BITS = 33

Label = tuple[int, int]
PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def record_digest(*columns: str | Column) -> Column:
    """Digest of a record: each value with its length in bytes, so that no two records share an input."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proof_digest(proof: str | Column) -> Column:
    """Digest of all digests of a proof, from the leaf's neighbours up to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def height_of(size: int) -> int:
    """Levels between the leaves and the root of a tree of ``size`` leaves."""
    height = 0
    while size > 1:
        size, height = -(-size // RUN), height + 1
    return height


def digests_by_label(leaves: list[str], height: int) -> dict[Label, str]:
    """The digest of every node ``(level, index)`` up to ``height``, children before parents."""
    known = {(0, i): digest for i, digest in enumerate(leaves)}
    queue = [((1, i // RUN), i, digest) for i, digest in enumerate(leaves)] if height else []
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        known[label] = sha256("".join(children).encode()).hexdigest()
        level, index = label
        if level < height:
            heappush(queue, ((level + 1, index // RUN), index, known[label]))
    return known


def leaf_proofs(known: dict[Label, str], height: int, above: list[dict]) -> list[list[dict]]:
    """Each leaf's proof, in the order of leaves, where ``above`` is the proof of the node they end in."""
    queue, proofs = [((-height, 0), above)], []
    while queue:
        (depth, index), proof = heappop(queue)
        if depth == 0:
            proofs.append(proof)
            continue
        first = index * RUN
        run = [known[(-depth - 1, i)] for i in range(first, first + RUN) if (-depth - 1, i) in known]
        for i in range(len(run)):
            beside = {"before": "".join(run[:i]), "after": "".join(run[i + 1 :])}
            heappush(queue, ((depth + 1, first + i), [beside, *proof]))
    return proofs


def block_digests(table: pa.Table) -> tuple[pa.Table, dict[Label, str], int]:
    """A block's nodes in order, the digests above them, and how many levels the block holds."""
    table = table.sort_by("position")
    height = min(BLOCK_HEIGHT, height_of(table["size"][0].as_py()))
    return table, digests_by_label(table["digest"].to_pylist(), height), height


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``position`` in their tree, from 0, and the ``size`` of that tree.

    Rows are dealt to tasks by ranges of the order, so a large tree spreads
    over many.  Each range's row count, one number a task and tree, gives the
    next one's first position.
    """
    place = F.monotonically_increasing_id()
    placed = cut_lineage(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("place", place))
    placed = placed.withColumn("range", F.shiftright("place", POSITION_BITS))
    ranges = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = F.sum("n").over(whole.orderBy("range")) - F.col("n")
    ranges = ranges.select("tree", "range", (earlier - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    joined = placed.join(broadcast_counted(ranges), ["tree", "range"])
    return joined.withColumn("position", F.col("place") + F.col("shift")).drop("range", "place", "shift")


def block_roots(nodes: DataFrame) -> DataFrame:
    """The nodes ``BLOCK_HEIGHT`` levels further up, or the root of a tree that ends before."""

    def reduce(table: pa.Table) -> pa.Table:
        table, known, height = block_digests(table)
        size, position = table["size"][0].as_py(), table["position"][0].as_py()
        root = {"tree": table["tree"][0].as_py(), "position": position // BLOCK, "size": -(-size // BLOCK), "digest": known[(height, 0)]}
        return pa.Table.from_pylist([root])

    narrow = nodes.select("tree", "position", "size", "digest")
    return narrow.groupBy("tree", F.floor(F.col("position") / BLOCK)).applyInArrow(
        reduce, "tree string, position long, size long, digest string"
    )


def levels_above(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the block roots above them, up to tables of one node a tree."""
    levels = [nodes]
    while (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
        levels.append(cut_lineage(block_roots(levels[-1])))
    return levels


def with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with the ``subroot``, ``root`` and ``proof`` that their blocks hand down."""
    block = F.floor(F.col("position") / BLOCK)
    kept = [f for f in nodes.schema if f.name not in ("subroot", "root", "proof")]
    ends = [T.StructField(name, kind) for name, kind in (("subroot", T.StringType()), ("root", T.StringType()), ("proof", PROOF))]
    proof_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def prove(table: pa.Table, parents: pa.Table) -> pa.Table:
        table, known, height = block_digests(table)
        parent = parents.select(["subroot", "root", "proof"]).to_pylist()[0]
        proofs = leaf_proofs(known, height, parent["proof"])
        out = table.select([f.name for f in kept])
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([parent[name]] * len(out), pa.string()))
        return out.append_column("proof", pa.array(proofs, proof_type))

    grouped = nodes.select(*(f.name for f in kept)).groupBy("tree", block)
    # Names of their own keep the two sides apart where one table is behind both.
    parents = above.select(F.col("tree").alias("of_tree"), F.col("position").alias("of_block"), "subroot", "root", "proof")
    return grouped.cogroup(parents.groupBy("of_tree", "of_block")).applyInArrow(prove, T.StructType(kept + ends))


def with_proofs(records: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``records`` with the ``subroot`` of their group, the ``root`` of all and their ``proof``.

    ``leaf`` names the column of record digests.  Groups are ordered by their
    UTF-8 bytes, records by ``order``.  A proof lists, level by level, the
    digests before and after the record's own.
    """
    # A mark before the name keeps null apart from the empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    row = F.struct(*(c for c in records.columns if c not in ("subroot", "root", "proof")))
    leaves = records.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.col(order).alias("key"), row.alias("row"))
    groups = levels_above(numbered(leaves, "key", "digest"))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    top = levels_above(numbered(subroots, "group"))
    none_above = F.array().cast(PROOF).alias("proof")
    ends = top[-1].select("tree", "position", F.col("digest").alias("subroot"), F.col("digest").alias("root"), none_above)
    subroots = hand_down(top, ends)
    ends = subroots.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "proof")
    return hand_down(groups, ends).select("row.*", "subroot", "root", "proof")


def hand_down(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with proofs, where ``ends`` has what lies above each tree."""
    for nodes in reversed(levels[:-1] or levels):
        ends = with_paths(nodes, ends)
    return ends
