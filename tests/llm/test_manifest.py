"""Manifest trees against a plain recursive version, on invented records."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskloom.llm.merkle_manifest import BLOCK, folded, proof_digest, record_digest, with_proofs


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings, built level by level."""
    nodes, spots, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for proof, spot in zip(proofs, spots):
            proof += [d for i, d in enumerate(runs[spot // 8]) if i != spot % 8]
        nodes, spots = [digest(run) for run in runs], [spot // 8 for spot in spots]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> tuple[str, dict]:
    """The root, and ``(group, id, leaf)`` to subroot and siblings."""
    groups: dict = {}
    for doc_id, lang, text in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)]
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, digest(fields)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        leaves = sorted(groups[name])
        trees[name] = leaves, *plain_tree([leaf for *_, leaf in leaves])
    root, above = plain_tree([trees[name][1] for name in names])
    found = {}
    for name, more in zip(names, above):
        leaves, subroot, proofs = trees[name]
        for (known, doc_id, leaf), proof in zip(leaves, proofs):
            found[name, doc_id if known else None, leaf] = subroot, digest(proof + more)
    return root, found


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("clash")).repartition(5)
    records = docs.withColumn("leaf", record_digest("doc_id", "lang", "text"))
    proved = with_proofs(records, leaf="leaf", group="lang", order="doc_id")
    got = proved.withColumns({"sum": proof_digest("proof"), "end": folded("leaf", "proof")}).collect()
    root, expected = plain_manifest(rows)
    assert len(got) == len(rows)
    assert {r.root for r in got} == {r.end for r in got} == {root}
    assert {(r.lang, r.doc_id, r.leaf): (r.subroot, r.sum) for r in got} == expected


def test_every_tree_size_and_odd_records(spark):
    # Made-up records: groups of one, eight, nine and more than a block, null and empty groups, texts and ids.
    rows = [(i, "large", f"text {i}") for i in range(BLOCK + 9)]
    rows += [(i, "eight", None) for i in range(8)] + [(i, "nine", "é" * i) for i in range(9)]
    rows += [(1, None, "a"), (2, "", "b"), (None, "é", "no id"), (3, "é", "x" * 100_000)]
    check(spark, rows)


@pytest.mark.parametrize("count", [1, 2])
def test_one_group(spark, count):
    check(spark, [(i, "only", "text") for i in range(count)])


def test_repeated_records_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "x")] * 3, "doc_id long, lang string, text string")
    records = docs.withColumn("leaf", record_digest("doc_id", "text"))
    proved = with_proofs(records, "leaf", "lang", "doc_id")
    assert [r.ends for r in proved.select((folded("leaf", "proof") == F.col("root")).alias("ends")).collect()] == [True] * 3
    assert with_proofs(records.limit(0), "leaf", "lang", "doc_id").count() == 0


def test_altered_records_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", f"Text {i}") for i in range(20)], "doc_id long, lang string, text string")
    altered = F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text"))
    records = docs.select("doc_id", "lang", record_digest("text").alias("leaf"), record_digest(altered).alias("received"))
    proved = with_proofs(records, "leaf", "lang", "doc_id").where(folded("received", "proof") != F.col("root"))
    assert [r.doc_id for r in proved.collect()] == [7]
