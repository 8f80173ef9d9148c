"""Find equal texts by comparing recipes of chunks instead of the texts themselves.

A text, less its white space, is cut where its own content says so: at the first
sentence mark after ``CHUNK_LEAST`` characters. Equal passages so give equal
chunks wherever they stand. Each chunk gets a 64-bit identifier, and a text's
recipe is the ordered list of its chunks' identifiers. Chunk contents move once,
a repeated one only once from each task, to verify that an identifier stands for
one content. After that only recipes move: eight bytes for about a thousand
characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.sources.tables import read_table, run_dir

CHUNK_LEAST, CHUNK_MOST = 1024, 16384
WHITE_SPACE = r"[\x20\x09-\x0D]+"
CHUNK = rf"(?s).{{{CHUNK_LEAST},{CHUNK_MOST - 1}}}?[.!?。！？؟।]|.{{1,{CHUNK_MOST}}}"


def _chunks(docs: DataFrame, *others: Column) -> DataFrame:
    """``others``, ``id``, ``characters`` of the original text, the normalised ``body`` and its ``chunks``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        *others,
        F.col("doc_id").alias("id"),
        F.char_length(text).cast("long").alias("characters"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("body"),
    ).withColumn("chunks", F.regexp_extract_all("body", F.lit(CHUNK), F.lit(0)))


def ambiguous_identifiers(docs: DataFrame, identify: Callable[[Column], Column] = F.xxhash64) -> list[int]:
    """The identifiers that stand for more than one chunk content: a few dozen in 100 TB, mostly none."""
    chunk = _chunks(docs).select(F.explode("chunks").alias("chunk"))
    contents = chunk.groupBy(identify(F.col("chunk")).alias("identifier")).agg(
        F.min("chunk").alias("least"), F.max("chunk").alias("greatest")
    )
    return [r.identifier for r in contents.where("least <> greatest").select("identifier").collect()]


def recipes(docs: DataFrame, identify: Callable[[Column], Column] = F.xxhash64, key: str | None = None) -> DataFrame:
    """``row_id``, ``key``, ``id``, ``characters``, ``text_sha256`` and ``recipe`` of every document.

    ``row_id`` numbers the rows and ``key`` is the column of that name, or null.
    A chunk with an ambiguous identifier is listed by its SHA-256 instead.
    """
    ambiguous = ambiguous_identifiers(docs, identify)

    def verified(chunk: Column) -> Column:
        plain = identify(chunk)
        if not ambiguous:
            return plain
        return F.when(plain.isin(ambiguous), F.sha2(chunk, 256)).otherwise(plain.cast("string"))

    own = F.col(key) if key else F.lit(None).cast("long")
    return _chunks(docs, F.monotonically_increasing_id().alias("row_id"), own.alias("key")).select(
        "row_id", "key", "id", "characters", F.sha2("body", 256).alias("text_sha256"), F.transform("chunks", verified).alias("recipe")
    )


def find_copies(docs: DataFrame, identify: Callable[[Column], Column] = F.xxhash64, key: str | None = None) -> DataFrame:
    """Which document stays for each text: one row per document, dropped ones too.

    Texts are equal when they agree but for white space; null counts as empty.
    The longest original stays, then the smallest ``doc_id``, a null one last.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, true for one row of
    each text, ``text_sha256``, and the column ``key`` if one is named; other
    columns of ``docs`` are not read.
    """
    path = f"{run_dir(docs.sparkSession, 'exact_dedup')}/recipes"
    recipes(docs, identify, key).write.parquet(path)
    table = docs.sparkSession.read.parquet(path)
    groups = table.groupBy("recipe").agg(
        F.min(
            F.struct((-F.col("characters")).alias("shorter"), F.col("id").isNull().alias("unnamed"), "id", "row_id")
        ).alias("first"),
        F.count("*").alias("group_size"),
    )
    # The larger side comes first: Spark splits its hot recipes when it joins.
    return table.join(groups, "recipe").select(
        F.col("id").alias("doc_id"),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("first.row_id")).alias("kept"),
        "text_sha256",
        *([F.col("key").alias(key)] if key else []),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact copies among all documents."""
    return find_copies(read_table(spark, data_dir, "documents"))
