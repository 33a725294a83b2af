"""From raw documents to packed training sequences, in five stored stages.

``run`` applies the stages one after the other.  Each result is written as
Parquet to the cluster's shared folder and read again, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.first_fit import pack_documents
from riskloom.llm.frames import read_table, shared_folder
from riskloom.llm.mixing import mix_sources
from riskloom.llm.repeated_text import without_repeats
from riskloom.llm.similar_documents import one_of_each_class
from riskloom.llm.toxicity import index_examples, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble no labelled toxic examples."""
    return without_toxic(docs, *index_examples(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_class(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    shorter = without_repeats(docs)
    return shorter.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of their sources' targets; those taken twice appear twice."""
    rows = docs.select("doc_id", "text", F.array("source").alias("sources"), F.struct(*docs.columns).alias("row"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mix_sources(rows).select("row", copies.alias("copy")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4,096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_text", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table below ``sf_dir``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
