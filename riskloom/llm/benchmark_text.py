"""Finds and removes passages of benchmark items in training documents.

The windows of ten consecutive words of all items form a set of hashes, which
is broadcast where its measured size allows it.  Every window of every
document is looked up there, and a hit counts only if its words are the
item's.  An item of fewer words is one window of its own length.  Words are
runs of ASCII letters and digits and of all non-ASCII characters; the case of
A-Z doesn't matter.  Only DataFrame functions are used.

Null and empty texts have no words and no hits.  Repeated documents are each
reported.  Items are told apart by ``item_id``; one without an id marks words
but isn't named.  With an empty benchmark nothing is hit.  Other columns of
the documents pass through, unless they are named like a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import broadcast_measured, cut_lineage, read_table

WINDOW = 10
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
RESULTS = ("n_words", "spans", "items")


def words_of(text: str) -> Column:
    """The normalised words of a text, in order."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.filter(F.split(F.coalesce(folded, F.lit("")), f"[{BETWEEN_WORDS}]+"), lambda word: word != "")


def window_starts(words: Column, length: Column) -> Column:
    """Positions, from 1, at which a window of ``length`` words starts."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``hash, length, passage, items`` for every different window of the benchmark's items."""
    words = F.col("words")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of("text").alias("words"))
    items = items.where(F.size(words) > 0).withColumn("length", F.least(F.size(words), F.lit(WINDOW)))
    passages = items.withColumn("start", F.explode(window_starts(words, F.col("length"))))
    window = F.slice(words, F.col("start"), F.col("length"))
    return (
        passages.select(F.xxhash64(window).alias("hash"), "length", F.array_join(window, " ").alias("passage"), "item")
        .groupBy("hash", "length", "passage")
        .agg(F.collect_set("item").alias("items"))
    )


def text_key(text: str) -> Column:
    """A short key of a whole text; hits of equal keys are verified against the words."""
    return F.xxhash64(text, F.octet_length(text))


def possible_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``key, hits``: for each text, where the hash of a benchmark window occurs, in the order of the text."""
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect()) or [WINDOW]
    words, length = F.col("words"), F.col("length")
    hashes = F.transform(window_starts(words, length), lambda i: F.xxhash64(F.slice(words, i, length)))
    looked_up = (
        docs.select(text_key("text").alias("key"), words_of("text").alias("words"))
        .withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
        .select("key", F.posexplode(hashes).alias("start", "hash"))
    )
    found = looked_up.join(broadcast_measured(windows, F.octet_length("passage") + 100 * F.size("items")), "hash")
    # Copies of one text give one hit, combined before the shuffle.
    once = found.groupBy("key", "start", "length", "passage").agg(F.first("items").alias("items"))
    hit = F.struct((F.col("start") + 1).alias("start"), "length", "passage", "items")
    return once.groupBy("key").agg(F.sort_array(F.collect_list(hit)).alias("hits"))


def joined_spans(hits: Column) -> Column:
    """Runs of words, ``first`` to ``last``, that are covered by sorted hits."""

    def extend(spans: Column, hit: Column) -> Column:
        first, last = hit["start"], hit["start"] + hit["length"] - 1
        before = F.element_at(spans, -1)
        longer = F.struct(before["first"].alias("first"), F.greatest(before["last"], last).alias("last"))
        apart = (F.size(spans) == 0) | (first > F.coalesce(F.try_element_at(spans, F.lit(-1))["last"], F.lit(0)) + 1)
        alone = F.array(F.struct(first.alias("first"), last.alias("last")))
        return F.when(apart, F.concat(spans, alone)).otherwise(F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(longer)))

    return F.aggregate(hits, F.array().cast("array<struct<first:int,last:int>>"), extend)


def with_benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, the ``spans`` of words that occur in the benchmark, and the ``items`` they come from."""
    windows = cut_lineage(benchmark_windows(benchmark))
    found = cut_lineage(possible_hits(docs, windows))
    size = F.aggregate("hits", F.lit(0), lambda n, h: n + F.octet_length(h["passage"]) + 100 * F.size(h["items"]))
    row = F.struct(*(F.col(c) for c in docs.columns if c not in RESULTS))
    rows = docs.select(row.alias("row"), text_key("text").alias("key"), words_of("text").alias("words"))
    joined = rows.join(broadcast_measured(found, size), "key", "left")
    same = F.filter("hits", lambda h: F.array_join(F.slice("words", h["start"], h["length"]), " ") == h["passage"])
    verified = joined.withColumn("true_hits", F.coalesce(same, F.array()))
    return verified.select(
        "row.*",
        F.size("words").cast("long").alias("n_words"),
        joined_spans(F.col("true_hits")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("true_hits", lambda h: h["items"])))).alias("items"),
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False) -> DataFrame:
    """``docs`` without the passages that occur in the benchmark, or without the documents that hold any.

    What stands between the words of a passage goes with it.
    """
    marked = with_benchmark_spans(docs, benchmark)
    if whole_documents:
        return marked.where(F.size("spans") == 0).select(*docs.columns)
    pieces = F.regexp_extract_all("text", F.lit(f"[{BETWEEN_WORDS}]+|[^{BETWEEN_WORDS}]+"), F.lit(0))
    # Words and what lies between them take turns, so the n-th word is piece 2n - 1, or 2n after a leading gap.
    lead = F.when(F.col("text").rlike(f"^[{BETWEEN_WORDS}]"), 0).otherwise(-1)
    ends = F.concat(F.transform("spans", lambda s: 2 * s["first"] + lead), F.array(F.size("pieces") + 1))
    starts = F.concat(F.array(F.lit(1)), F.transform("spans", lambda s: 2 * s["last"] + lead + 1))
    kept = F.zip_with(starts, ends, lambda start, end: F.array_join(F.slice("pieces", start, end - start), ""))
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.array_join(kept, ""))
    return marked.withColumn("pieces", pieces).withColumn("text", text).select(*docs.columns)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words occur in benchmark passages, and a digest of the items' ids."""
    marked = with_benchmark_spans(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1).cast("long")
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
