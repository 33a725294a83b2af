"""Mixing sources to target weights, with as little repetition as possible.

Documents are aggregated by the set of sources they belong to.  A minimum-cost
flow routes the size of each such group to the sources' quotas: a first pass
over a group is cheapest and every further pass costs more, so text repeats
only where a quota needs it.  Documents are then chosen by a seeded hash
within size classes, longest first; what one class misses its share by is
handed to the next shorter one, so the mix ends close to its quotas.

Only the per-group sums reach the driver; their number is that of the
distinct source sets.  Documents of no words are never taken.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import read_table

WEIGHTS = (3.0, 1.0, 2.0)
VOLUME = 1.5
MAX_PASSES = 2
BUCKETS = 1024


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_shares(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight such that nothing exceeds ``most`` times its size."""
    targets = [0.0] * len(sizes)
    open_ends = set(range(len(sizes)))
    while open_ends:
        rest = total - sum(t for i, t in enumerate(targets) if i not in open_ends)
        unit = rest / sum(weights[i] for i in open_ends)
        full = {i for i in open_ends if unit * weights[i] > most * sizes[i]}
        for i in full or open_ends:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        open_ends -= full
    return targets


def route(groups: Sequence[Sequence[int]], sizes: Sequence[int], quotas: Sequence[float], passes: int) -> list[float]:
    """Size taken from each group of documents by a minimum-cost flow.

    ``groups`` lists the sources of each group.  A pass over a group costs
    more than the pass before, and equally much in all groups, so offering the
    passes one after another and augmenting along shortest paths is optimal.
    """
    flow: dict[tuple[int, int], float] = {}
    members: dict[int, list[int]] = {}
    for g, sources in enumerate(groups):
        for s in sources:
            members.setdefault(s, []).append(g)
    wanted, taken = list(map(float, quotas)), [0.0] * len(groups)
    for level in range(1, passes + 1):
        for g, size in enumerate(sizes):
            while taken[g] < level * size:
                came: dict[tuple[str, int], tuple[str, int] | None] = {("group", g): None}
                queue, end = deque(came), None
                while queue and end is None:
                    kind, node = at = queue.popleft()
                    if kind == "source" and wanted[node] > 1e-6:
                        end = at
                        continue
                    steps = groups[node] if kind == "group" else [x for x in members[node] if flow.get((x, node), 0) > 1e-6]
                    for step in steps:
                        new = ("source" if kind == "group" else "group", step)
                        if new not in came:
                            came[new] = at
                            queue.append(new)
                if end is None:
                    break
                path = [end]
                while came[path[-1]]:
                    path.append(came[path[-1]])
                path.reverse()
                back = [flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "source"]
                amount = min(level * size - taken[g], wanted[end[1]], *back)
                for a, b in zip(path, path[1:]):
                    edge, sign = ((a[1], b[1]), 1) if a[0] == "group" else ((b[1], a[1]), -1)
                    flow[edge] = flow.get(edge, 0.0) + sign * amount
                taken[g] += amount
                wanted[end[1]] -= amount
    return taken


def selection_cuts(frame: pd.DataFrame, taken: float) -> pd.DataFrame:
    """How many passes, and up to which hash bucket one more, each size class of a group gives."""
    total = int(frame["size"].sum())
    passes = int(taken // total) if total else 0
    share, missed, cuts = (taken / total - passes if total else 0.0), 0.0, []
    for size_class, part in sorted(frame.groupby("size_class"), key=lambda x: -x[0]):
        part = part.sort_values("bucket")
        sums = np.concatenate([[0], part["size"].cumsum()])
        want = share * sums[-1] + missed
        best = int(np.abs(sums - want).argmin())
        missed = want - sums[best]
        cuts.append((size_class, passes, int(part["bucket"].iloc[best - 1]) + 1 if best else 0))
    return pd.DataFrame(cuts, columns=["size_class", "passes", "cut"])


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME, passes: int = MAX_PASSES, seed: int = 11
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``docs`` has ``doc_id``, ``text`` and ``sources``, the array of source
    names a document belongs to (a null name is a source of its own).  Sources
    in the order of their names, null last, weigh ``weights`` over and over,
    and share ``volume`` times the size of all documents; no target exceeds
    ``passes`` times its source's size.  ``source_size`` and ``target`` are
    those of a document's first source.  Documents without any source are not
    taken.  Other columns of ``docs`` are kept; one named like a result gets
    the prefix ``input_``.  An empty table gives no rows.
    """
    sources = F.coalesce("sources", F.array().cast("array<string>"))
    group = F.array_sort(F.array_distinct(F.transform(sources, lambda s: F.struct(s.isNull(), F.coalesce(s, F.lit(""))))))
    place = F.struct(
        word_count("text").alias("size"),
        F.to_json(F.struct(group.alias("g"))).alias("group_key"),
        F.floor(F.log2(word_count("text") + 1)).cast("int").alias("size_class"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BUCKETS)).alias("bucket"),
    )
    placed = docs.withColumn("__place", place)
    sums = (
        placed.select("__place.*", group.alias("members")).groupBy("group_key", "size_class", "bucket")
        .agg(F.sum("size").alias("size"), F.first("members").alias("members"))
    )
    found = sums.groupBy("group_key").agg(F.sum("size").alias("size"), F.first("members").alias("members")).collect()
    found.sort(key=lambda r: r["group_key"])
    names = sorted({tuple(m) for row in found for m in row["members"]})
    groups = [[names.index(tuple(m)) for m in row["members"]] for row in found]
    source_sizes = [sum(row["size"] for row, g in zip(found, groups) if s in g) for s in range(len(names))]
    total = volume * sum(row["size"] for row in found)
    quotas = capped_shares(source_sizes, [weights[i % len(weights)] for i in range(len(names))], total, passes)
    taken = dict(zip((row["group_key"] for row in found), route(groups, [row["size"] for row in found], quotas, passes)))
    first = {row["group_key"]: (source_sizes[g[0]], quotas[g[0]]) for row, g in zip(found, groups) if g}

    def cut(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        size, target = first.get(key[0], (0, 0.0))
        return selection_cuts(frame, taken[key[0]]).assign(group_key=key[0], source_size=size, target=target)

    cuts = sums.drop("members").groupBy("group_key").applyInPandas(
        cut, "group_key string, size_class int, passes int, cut long, source_size long, target double"
    )
    own, cut_of = F.col("__place"), F.col("__cut")
    same = (own["group_key"] == cut_of["group_key"]) & (own["size_class"] == cut_of["size_class"])
    copies = cut_of["passes"] + (own["bucket"] < cut_of["cut"]).cast("int")
    results = {
        "size": own["size"], "source_size": cut_of["source_size"], "target": cut_of["target"],
        "copies": copies, "taken": own["size"] * copies,
    }
    kept = [docs[f"`{name}`"].alias(f"input_{name}" if name in results else name) for name in docs.columns]
    return placed.join(F.broadcast(cuts.select(F.struct("*").alias("__cut"))), same).select(
        *kept, *(value.alias(name) for name, value in results.items())
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of its sources takes, repeats counted."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
