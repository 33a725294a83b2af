"""Mergeable document fingerprints: all shingle hashes below a fixed share of the hash range.

A longer text keeps more hashes, so fingerprints of very unequal documents
still tell how much of one lies in the other (``containment``), and the
fingerprint of a collection follows from its documents' (``merged``).  Only
DataFrame functions are used.

Shingles are five words in a row (all words of a shorter text).  A text whose
hashes all lie above the limit keeps its least one, so only texts without
words have an empty fingerprint.  Null texts count as empty.  Rows without an
id come last and are followed by an empty text.  Repeated rows each keep their
place, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import broadcast_counted, read_table

SHINGLE = 5
KEPT_SHARE = 0.25
BUCKET_WIDTH = 256
GROUP_WIDTH = 4096


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, in order."""
    return F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def highest_kept(share: float) -> int:
    """The signed 64-bit value below which ``share`` of all hashes lie."""
    return int((share - 0.5) * 2**64)


def sketch_of(words: Column, share: float = KEPT_SHARE) -> Column:
    """Sorted shingle hashes below ``share`` of the hash range, from word hashes."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))
    kept = F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < highest_kept(share))))
    return F.when(F.size(words) == 0, F.array().cast("array<long>")).when(F.size(kept) == 0, F.array(F.array_min(hashes))).otherwise(kept)


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two sketches; 1 for two empty ones."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def merged(*sketches: str, share: float = KEPT_SHARE) -> Column:
    """The sketch of all texts behind some sketches, as if their shingles had been read together.

    With a smaller ``share`` than the sketches were made with, it also thins
    them, so that sketches of different shares can be compared.
    """
    every = F.array_sort(F.array_distinct(F.flatten(F.array(*sketches))))
    kept = F.filter(every, lambda h: h < highest_kept(share))
    return F.when(F.size(kept) == 0, F.slice(every, 1, 1)).otherwise(kept)


def containment(part: str, whole: str, share: float = KEPT_SHARE) -> Column:
    """Estimated share of one text's shingles that another text holds, from their sketches.

    1 for a text without words.  Null for a text so short that no hash lies
    below the limit, unless the two sketches are equal: nothing tells then.
    """
    kept = F.filter(part, lambda h: h < highest_kept(share))
    return (
        F.when((F.size(part) == 0) | (F.col(part) == F.col(whole)), F.lit(1.0))
        .when(F.size(kept) > 0, F.size(F.array_intersect(kept, F.col(whole))) / F.size(kept))
    )


def as_text(sketch: str) -> Column:
    """A sketch as hexadecimal hashes joined by blanks."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), " ")


def successors(keys: DataFrame, low: int, high: int, width: int) -> DataFrame:
    """``key`` and ``next``, the next larger key or null, of a table of distinct integer keys.

    Keys are ordered within groups of ``width`` consecutive values, and the
    groups' first keys in turn, so no task orders more than a group.
    """
    if high - low < width:
        return keys.withColumn("next", F.lead("key").over(Window.partitionBy(F.lit(0)).orderBy("key")))
    group = F.floor((F.col("key") - low) / width)
    grouped = keys.withColumn("group", group)
    firsts = grouped.groupBy("group").agg(F.min("key").alias("key")).select("key")
    later = successors(firsts, low, high, width * GROUP_WIDTH).select(group.alias("group"), F.col("next").alias("after"))
    inner = F.lead("key").over(Window.partitionBy("group").orderBy("key"))
    return grouped.withColumn("inner", inner).join(later, "group").select("key", F.coalesce("inner", "after").alias("next"))


def with_next_document(docs: DataFrame) -> DataFrame:
    """``doc_id, text, sketch`` with the text and sketch of the next document in the order of ids.

    The first document follows the last.  Texts are shuffled once, to buckets
    of neighbouring ids; the first document of a bucket is also sent to the
    bucket before it.  Rows that share an id follow each other.  Those without
    one have no place in the order; an empty text follows them.
    """
    unplaced = docs.where("doc_id IS NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    unplaced = unplaced.withColumn("words", word_hashes(F.col("text"))).select(
        "doc_id", "text", sketch_of(F.col("words")).alias("sketch"),
        F.lit("").alias("next_text"), F.array().cast("array<long>").alias("next_sketch"),
    )
    docs = docs.where("doc_id IS NOT NULL")
    ends = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    low, high = ends["low"] or 0, ends["high"] or 0
    bucket = F.floor((F.col("doc_id") - low) / BUCKET_WIDTH)
    firsts = docs.groupBy(bucket).agg(F.min("doc_id").alias("key")).select("key")
    visits = successors(firsts, low, high, BUCKET_WIDTH * GROUP_WIDTH).select(
        F.coalesce("next", F.lit(low)).alias("visitor"), F.floor((F.col("key") - low) / BUCKET_WIDTH).alias("visited")
    )
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), bucket.alias("own"))
    places = F.array(
        F.struct(F.col("own").alias("bucket"), F.lit(False).alias("visits")),
        F.struct(F.col("visited").alias("bucket"), F.lit(True).alias("visits")),
    )
    dealt = (
        own.join(broadcast_counted(visits), F.col("doc_id") == F.col("visitor"), "left")
        .withColumn("place", F.explode(F.filter(places, lambda p: p["bucket"].isNotNull())))
        .select("doc_id", "text", "place.*")
        .repartition("bucket")
        .withColumn("words", word_hashes(F.col("text")))
        .select("doc_id", "text", "bucket", "visits", sketch_of(F.col("words")).alias("sketch"))
    )
    order = Window.partitionBy("bucket").orderBy("visits", "doc_id", "text")
    return (
        dealt.withColumns({"next_text": F.lead("text").over(order), "next_sketch": F.lead("sketch").over(order)})
        .where(~F.col("visits"))
        .drop("bucket", "visits")
        .unionByName(unplaced)
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half is the start of the next document.

    The similarities show what the fingerprints tell apart: half-edited copies
    lie between unrelated texts and equal ones.
    """
    pairs = with_next_document(read_table(spark, root, "documents"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half)
    )
    return (
        pairs.withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("edited", edited)
        .withColumn("edited_words", word_hashes(F.col("edited")))
        .withColumn("edited_sketch", sketch_of(F.col("edited_words")))
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("sketch").alias("fingerprint"),
            as_text("edited_sketch").alias("edited_fingerprint"), likeness("sketch", "edited_sketch").alias("near_edited"),
            likeness("sketch", "next_sketch").alias("near_next"),
        )
    )
