"""Pick the documents that look most like good text, by importance resampling.

Two generative models of hashed words and word pairs, one of target text and one
of all text, give each document a weight: the ratio of its probabilities. Adding
Gumbel noise to the logarithm and keeping the largest sums draws documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.llm.words import WORDS_AND_MARKS, hash_words, mix, slices, sums_of_runs
from ballotframe.sources.tables import read_table, run_dir

#: Hashed features of each model.
BUCKETS = 10_000
#: Target documents that the target model is fitted on, at most: those whose hashed ids are smallest.
TARGET_SAMPLE = 20_000
#: Added to each feature's count.
SMOOTHING = 1.0
#: Characters of text handled at a time.
TEXT_HELD = 1 << 22
#: Bins of a pass over the keys, and the rows that the last pass may sort.
BINS, SORTED = 4096, 100_000


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words and of all pairs of successive words, and their number in each text."""
    words, counts = hash_words(texts, WORDS_AND_MARKS)
    owner = np.repeat(np.arange(len(texts)), counts)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[owner[:-1] == owner[1:]]
    both = np.concatenate([words, pairs])
    order = np.argsort(np.concatenate([owner, owner[:-1][owner[:-1] == owner[1:]]]), kind="stable")
    return (both[order] % np.uint64(BUCKETS)).astype(np.int64), 2 * counts - (counts > 0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts of a task's ``(text, is_target)`` rows: of all of them and of the target ones."""
    every, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        texts, good = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=bool)
        for part in slices(texts, TEXT_HELD):
            feature, counts = _features(texts[part])
            every += np.bincount(feature, minlength=BUCKETS)
            target += np.bincount(feature[np.repeat(good[part], counts)], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(BUCKETS)), pa.array(every), pa.array(target)], names=["feature", "n", "target"]
    )


def fit(docs: DataFrame, targets: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """The logarithm of target against raw probability of each feature.

    The raw model counts all of ``docs``. The target model counts the documents
    whose ``key`` is among ``targets``, of which at most ``TARGET_SAMPLE`` are used.
    """
    sample = targets.select(F.col(key).alias("target_key")).distinct()
    sample = sample.orderBy(F.xxhash64("target_key"), "target_key").limit(TARGET_SAMPLE)
    joined = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(sample), F.col("key") == F.col("target_key"), "left"
    )
    rows = (
        joined.select("text", F.col("target_key").isNotNull().alias("good"))
        .mapInArrow(_count, "feature long, n long, target long")
        .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("target").alias("target"))
        .toPandas()
    )
    every, target = np.full(BUCKETS, SMOOTHING), np.full(BUCKETS, SMOOTHING)
    every[rows.feature] += rows.n
    target[rows.feature] += rows.target
    return np.log(target / target.sum()) - np.log(every / every.sum())


def log_weights(docs: DataFrame, ratios: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``log_weight``, the sum of ``ratios`` over a text's features; 0 for a null or empty text."""
    kind = docs.schema[key].dataType.simpleString()

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in slices(texts, TEXT_HELD):
                feature, counts = _features(texts[part])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start : part.stop], pa.array(sums_of_runs(ratios[feature], counts))],
                    names=[key, "log_weight"],
                )

    return docs.select(key, text).mapInArrow(weighed, f"`{key}` {kind}, log_weight double")


def _cut(rows: DataFrame, k: int) -> tuple[float, object] | None:
    """The ``k``-th row of ``(sample_key, id)`` by falling key and rising id.

    Each pass counts the rows in equal bins of the range that still holds that
    row and goes on with its bin, so only bin counts reach the Spark driver.
    """
    low, high, n = rows.agg(F.min("sample_key"), F.max("sample_key"), F.count("sample_key")).first()
    if k <= 0 or k > n:
        return None
    while n > SORTED and high > low:
        width = (high - low) / BINS
        place = F.least(F.floor((F.col("sample_key") - low) / width), F.lit(BINS - 1)).alias("place")
        inside = rows.where(F.col("sample_key").between(low, high))
        found = inside.groupBy(place).agg(F.count("*"), F.min("sample_key"), F.max("sample_key")).collect()
        for _, n, least, most in sorted(found, reverse=True):
            if k <= n:
                break
            k -= n
        if (least, most) == (low, high):
            break
        low, high = least, most
    inside = rows.where(F.col("sample_key").between(low, high))
    last = inside.orderBy(F.desc("sample_key"), "id").limit(k).orderBy("sample_key", F.desc("id")).first()
    return last.sample_key, last.id


def resample(weights: DataFrame, k: int, seed: int = 1, key: str = "doc_id") -> DataFrame:
    """Draw ``k`` rows without replacement in proportion to their weights: adds ``sample_key`` and ``kept``.

    The noise comes from ``key`` and ``seed``, so reruns draw the same rows;
    all are kept if there are no more than ``k``. ``weights`` is read several
    times and should be a written table.
    """
    uniform = ((F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND((1 << 52) - 1)) + 0.5) / float(1 << 52)
    keyed = weights.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform)))
    cut = _cut(keyed.select("sample_key", F.col(key).alias("id")), k)
    if cut is None:
        return keyed.withColumn("kept", F.lit(k > 0))
    above, same = F.col("sample_key") > cut[0], F.col("sample_key") == cut[0]
    return keyed.withColumn("kept", above | (same & (F.col(key) <= F.lit(cut[1]))))


def select_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by its likeness to good, non-toxic text and keep as large a share as is good.

    The labelled documents say what is good and how large that share is. Every
    document has its row, with ``kept`` telling whether it was drawn.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    ratios = fit(docs, labels.where(good))
    share = labels.agg(F.avg(F.coalesce(good, F.lit(False)).cast("int"))).first()[0] or 0.0
    path = f"{run_dir(spark, 'resampling')}/weights"
    log_weights(docs, ratios).write.parquet(path)
    weights = spark.read.parquet(path)
    return resample(weights, round(share * weights.count()))
