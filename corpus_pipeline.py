"""Prepare a document corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before kept, and its result is
written as Parquet before the next begins. The first stage numbers the rows, and
the others tell them apart by that number: a ``doc_id`` can be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.llm import exact_dedup, language_id, mixing, near_dedup, packing
from ballotframe.sources.tables import read_table, run_dir

ROW = "row_number"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that read like no language of the corpus."""
    return language_id.accepted(docs, language_id.learn(docs)).withColumn(ROW, F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return docs.join(exact_dedup.find_copies(docs, key=ROW).where("kept").select(ROW), ROW, "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return docs.join(near_dedup.near_copies(docs, key=ROW).where("kept").select(ROW), ROW, "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents until each source has its share of words."""
    return mixing.mixed_texts(docs, key=ROW)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences."""
    return packing.pack_texts(docs, packing.vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages and return the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
