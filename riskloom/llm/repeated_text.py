"""Removal of byte strings that occur more than once in a collection.

Every byte covered by a string of ``length`` bytes (200) that also starts
somewhere else is removed, in all places where it occurs.

The suffixes to sort are those at every byte, far too many to move.  A
difference cover makes them few: a sample of positions such that equal strings
are sampled at equal places.  Here the text itself picks the sample, the least
hash among the half-length substrings of each string.

1. Sampled positions are named by their substring.  A name that occurs once
   settles all strings sampled there: they are unique.
2. Strings sampled at one position form a run.  Runs that are equal as a whole
   are repeated, whatever else holds their name.
3. What remains are runs that share a name but differ somewhere.  The suffixes
   in them are sorted within their name, and adjacent ones are compared over
   their first ``length`` bytes.
4. A name that very many different runs share would be too much for one task.
   Its strings are named one by one, by the hash of all their bytes, and those
   whose name occurs again are repeated.

Null texts count as empty, and texts shorter than ``length`` lose nothing.
Repeated rows are repeated text and lose all that is long enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import broadcast_measured, cut_lineage, read_table
from riskloom.llm.text_hashes import SubstringHashes, mixed

LENGTH = 200
LARGE_NAME = 500
ROWS_PER_TASK_GROUP = 4_000
DOCS_PER_MERGE_GROUP = 500
RUN = "row_id long, first long, last long, name long, whole long, twin boolean"


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row, by doubling."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[:-rest], values[rest:]) if rest else values


def sampled_runs(raw: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``first, last, name, whole, twin`` of the runs of string starts sampled at one position.

    ``whole`` is the hash of all text the run's strings cover.  ``twin`` marks
    runs whose name occurs twice nearby, whose own strings may thus be equal.
    """
    half = length // 2
    hashes = SubstringHashes(raw)
    names = hashes.all_of_length(half)
    width = length - half + 1
    least = sliding(names, width, np.minimum)
    edges = np.flatnonzero(least[1:] != least[:-1]) + 1
    first = np.concatenate([[0], edges])
    last = np.concatenate([edges, [len(least)]]) - 1
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    sampled = names[names == sliding(padded, width, np.maximum)]
    name = least[first]
    twins = sampled[1:][sampled[1:] == sampled[:-1]]
    twin = np.isin(name, twins) if len(twins) else np.zeros(len(name), bool)
    whole = hashes.between(first, last + length) ^ mixed((last - first).astype(np.uint64))
    return first, last, name.view(np.int64), whole.view(np.int64), twin


def text_bytes(value: pa.Scalar) -> bytes:
    return (value.as_py() or "").encode("utf-8", "replace")


def all_runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of every row of ``docs`` (``row_id``, ``text``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, held = [], 0
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = text_bytes(text)
                if len(raw) >= length:
                    first, *rest = sampled_runs(raw, length)
                    parts.append((np.full(len(first), row_id), first, *rest))
                    held += len(first)
                if held > 200_000:
                    yield run_batch(parts)
                    parts, held = [], 0
            if parts:
                yield run_batch(parts)

    return docs.select("row_id", "text").mapInArrow(find, RUN)


def run_batch(parts: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(column)) for column in zip(*parts)], ["row_id", "first", "last", "name", "whole", "twin"]
    )


def texts_with(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``row_id, text, firsts, lasts, names`` of the rows of ``docs`` that hold any of ``runs``."""
    wanted = cut_lineage(
        runs.groupBy("row_id").agg(*(F.collect_list(c).alias(f"{c}s") for c in ("first", "last", "name")))
    )
    return docs.select("row_id", "text").join(broadcast_measured(wanted, 24 * F.size("firsts") + 50), "row_id")


def run_texts(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The text of runs, to be sorted with the others of their name."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for row_id, text, *found in zip(*batch.columns):
                raw, row_id = text_bytes(text), row_id.as_py()
                rows.extend((row_id, f, name, raw[f : l + length]) for f, l, name in zip(*(c.as_py() for c in found)))
                if len(rows) > 50_000:
                    yield text_batch(rows)
                    rows = []
            if rows:
                yield text_batch(rows)

    return texts_with(docs, runs).mapInArrow(read, "row_id long, first long, name long, piece binary")


def repeated_strings(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``row_id, start, end`` of the strings of ``runs`` that occur again in them."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_id, text, firsts, lasts, _ in zip(*batch.columns):
                hashes = SubstringHashes(text_bytes(text))
                starts = np.concatenate([np.arange(f, l + 1) for f, l in zip(firsts.as_py(), lasts.as_py())])
                names = hashes.between(starts, starts + length).view(np.int64)
                columns = [pa.array(c) for c in (np.full(len(starts), row_id.as_py()), starts, names)]
                yield pa.RecordBatch.from_arrays(columns, ["row_id", "start", "name"])

    strings = cut_lineage(texts_with(docs, runs).mapInArrow(name, "row_id long, start long, name long"))
    again = strings.groupBy("name").count().where("count > 1").select("name")
    return strings.join(again, "name").select("row_id", "start", (F.col("start") + length).alias("end"))


def text_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], ["row_id", "first", "name", "piece"]
    )


def equal_neighbours(pieces: list[bytes], names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and place of every string in ``pieces`` that also starts elsewhere under the same name.

    Suffixes are ordered by name and first ``length`` bytes; each is compared
    with the next.
    """
    counts = np.array([len(p) - length + 1 for p in pieces])
    joined = np.frombuffer(b"".join(pieces), np.uint8)
    begins = np.cumsum([0, *(len(p) for p in pieces[:-1])])
    piece = np.repeat(np.arange(len(pieces)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begins[piece] + place
    keys = SubstringHashes(joined.tobytes()).between(starts, starts + length)
    order = np.lexsort((keys, names[piece]))
    a, b = order[:-1], order[1:]
    near = np.flatnonzero((keys[a] == keys[b]) & (names[piece[a]] == names[piece[b]]))
    windows = np.lib.stride_tricks.sliding_window_view(joined, length)
    repeated = np.zeros(len(order), bool)
    for part in np.array_split(near, len(near) // 50_000 + 1):
        same = part[(windows[starts[a[part]]] == windows[starts[b[part]]]).all(axis=1)]
        repeated[a[same]] = repeated[b[same]] = True
    return piece[repeated], place[repeated]


def repeated_suffixes(texts: DataFrame, n_rows: int, length: int) -> DataFrame:
    """``row_id, start, end`` of the repeated stretches found by sorting within names."""

    def sort(table: pa.Table) -> pa.Table:
        frame = table.to_pandas()
        piece, place = equal_neighbours(frame["piece"].tolist(), frame["name"].to_numpy(), length)
        starts = frame["first"].to_numpy()[piece] + place
        fresh = np.concatenate([[True], (piece[1:] != piece[:-1]) | (starts[1:] != starts[:-1] + 1)])[: len(piece)]
        last = np.concatenate([fresh[1:], [True]])[: len(piece)]
        found = {"row_id": frame["row_id"].to_numpy()[piece[fresh]], "start": starts[fresh], "end": starts[last] + length}
        return pa.table({k: pa.array(v, pa.int64()) for k, v in found.items()})

    groups = max(1, n_rows // ROWS_PER_TASK_GROUP)
    grouped = texts.withColumn("task_group", F.pmod(F.xxhash64("name"), F.lit(groups)))
    return grouped.groupBy("task_group").applyInArrow(sort, "row_id long, start long, end long")


def repeated_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row_id`` and ``stretches``, packed pairs of 64-bit start and end, of rows with repeated text.

    ``docs`` has ``text`` and a ``row_id`` that no two rows share.
    """
    runs = all_runs(docs, length)
    names = runs.groupBy("name").agg(F.count("*").alias("n"), F.max("twin").alias("twin")).where("n > 1 or twin")
    shared = cut_lineage(runs.join(names.select("name"), "name"))
    wholes = cut_lineage(
        shared.groupBy("name", "whole").agg(
            F.count("*").alias("n"), F.max("twin").alias("twin"), F.min(F.struct("row_id", "first", "last")).alias("run")
        )
    )
    mixed_names = (
        wholes.groupBy("name").agg(F.count("*").alias("kinds"), F.max("twin").alias("twin")).where("kinds > 1 or twin")
        .select("name", (F.col("kinds") > LARGE_NAME).alias("large"))
    )
    doubtful = cut_lineage(wholes.join(mixed_names, "name").select("name", "large", "run.*"))
    few, many = doubtful.where("not large"), doubtful.where("large")
    sorted_out = repeated_suffixes(run_texts(docs, few, length), few.count(), length)
    if not many.isEmpty():
        sorted_out = sorted_out.union(repeated_strings(docs, many, length))
    equal = shared.join(wholes.where("n > 1").select("name", "whole"), ["name", "whole"])
    found = equal.select("row_id", F.col("first").alias("start"), (F.col("last") + length).alias("end")).union(sorted_out)

    def merge(table: pa.Table) -> pa.Table:
        frame = table.to_pandas().sort_values(["row_id", "start"])
        rows, packed = [], []
        for row_id, part in frame.groupby("row_id"):
            start, end = part["start"].to_numpy(), np.maximum.accumulate(part["end"].to_numpy())
            fresh = np.concatenate([[True], start[1:] > end[:-1]])
            last = np.concatenate([fresh[1:], [True]])
            rows.append(row_id)
            packed.append(np.stack([start[fresh], end[last]], axis=1).astype("<i8").tobytes())
        return pa.table({"row_id": pa.array(rows, pa.int64()), "stretches": pa.array(packed, pa.binary())})

    groups = max(1, docs.count() // DOCS_PER_MERGE_GROUP)
    return (
        found.withColumn("task_group", F.pmod(F.xxhash64("row_id"), F.lit(groups)))
        .groupBy("task_group").applyInArrow(merge, "row_id long, stretches binary")
    )


def without_stretches(raw: bytes, packed: bytes | None) -> tuple[bytes, int]:
    """The text without its repeated stretches, and their number."""
    spans = np.frombuffer(packed or b"", "<i8").reshape(-1, 2).tolist()
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at:start])
        at = end
    return b"".join([*kept, raw[at:]]), len(spans)


def with_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``stretches``, null where nothing repeats."""
    found = cut_lineage(repeated_stretches(docs, length))
    return docs.join(broadcast_measured(found, F.octet_length("stretches") + 50), "row_id", "left")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with repeated text taken out of ``text``.

    All rows stay.  A character that a stretch cuts in two is removed whole.
    Rows are told apart by ``doc_id`` and text, so texts that share an id, or
    have none, lose only what is repeated.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, packed: pd.Series) -> pd.Series:
        return pd.Series(
            [t if p is None else without_stretches(t.encode("utf-8", "replace"), p)[0].decode("utf-8", "ignore") for t, p in zip(texts, packed)]
        )

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("row_id"), "text")
    whole = with_stretches(rows, length).withColumn("text", cut("text", "stretches"))
    return whole.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document, what is removed from it as repeated text, and a checksum of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", F.col("doc_id").alias("row_id"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, packed in zip(batch.column(1), batch.column(2)):
                raw = text_bytes(text)
                kept, spans = without_stretches(raw, packed.as_py())
                rows.append((len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column) for column in zip(*rows))] if rows else [],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] if rows else [],
            )

    return with_stretches(docs).select("doc_id", "text", "stretches").mapInArrow(
        measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
