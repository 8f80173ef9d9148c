"""Tell a text's language with bit-sliced Bloom filters of letter trigrams.

One slot of the filter holds a bit for each language, so a lookup returns every
language that contains a trigram. A language's score is the share of the text's
trigrams that it contains, less what its filter returns by chance.

Scripts with thousands of letters have too many trigrams for any to be common,
so each of their letters stands alone.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotframe.llm.words import mix, slices
from ballotframe.sources.tables import read_table

UNDETERMINED = "und"
#: A language contains a trigram that makes up at least this share of its trigrams. A language
#: so has 50,000 trigrams at most, however much text it is learned from.
LEAST_SHARE = 2e-5
#: ... and that is at least this much as common in it as in the language that has it most.
LEAST_RATIO = 0.2
HASHES = 3
#: Characters of text handled at a time.
TEXT_HELD = 1 << 19
#: Code points of scripts with very many letters: Chinese, Japanese, Yi, Korean, cuneiform and
#: hieroglyphs, Tangut, old kana and Nushu, and the rarer Chinese ones.
LARGE_SCRIPTS = (
    (0x2E80, 0xA4D0), (0xAC00, 0xD7B0), (0xF900, 0xFB00), (0xFF66, 0xFFA0), (0x12000, 0x14680), (0x16FE0, 0x1B300), (0x20000, 0x40000),
)


@functools.cache
def _letters() -> np.ndarray:
    """For each code point 1 if it is a letter, 2 if one of a large script, else 0."""
    kind = np.array([chr(c).isalpha() for c in range(0x110000)], np.uint8)
    for begin, end in LARGE_SCRIPTS:
        kind[begin:end] *= 2
    return kind


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter with its neighbours, as one number, and the number of letters of each text.

    A letter of a large script comes without its neighbours.
    Anything but a letter counts as a space; upper case counts as lower case.
    """
    parts = [(t or "").lower() for t in texts]
    codes = np.frombuffer((" " + " ".join(parts) + " ").encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    kind = _letters()[codes]
    codes = np.where(kind, codes, 32)
    middle = np.flatnonzero(kind)
    offsets = np.cumsum([1, *[len(p) + 1 for p in parts]])
    grams = codes[middle - 1] << 42 | codes[middle] << 21 | codes[middle + 1]
    grams = np.where(kind[middle] == 2, codes[middle] << 21, grams)
    return grams, np.diff(np.searchsorted(middle, offsets))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``gram`` and its number in each batch of ``(text, lang)``."""
    for batch in batches:
        texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=object)
        for lang in set(langs):
            own = [texts[i] for i in np.flatnonzero(langs == lang)]
            for part in slices(own, TEXT_HELD):
                gram, n = np.unique(_trigrams(own[part])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)], names=["lang", "gram", "n"]
                )


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` has a row of bits for each slot, a bit for each language; ``chance`` is each one's false-positive rate."""

    languages: tuple[str, ...]
    slots: np.ndarray
    chance: np.ndarray


def _places(gram: np.ndarray, size: int) -> Iterator[np.ndarray]:
    h = mix(gram.astype(np.uint64))
    step = h >> np.uint64(32) | np.uint64(1)
    for k in range(HASHES):
        yield ((h + np.uint64(k) * step) & np.uint64(size - 1)).astype(np.int64)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilter:
    """Learn from all rows with a language. Only each language's common trigrams reach the Spark driver."""
    counts = (
        docs.where(F.col(lang).isNotNull())
        .select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(lang).alias("lang"))
        .mapInArrow(_count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    share = (F.col("n") / F.col("total")).alias("share")
    common = counts.join(totals, "lang").select("lang", "gram", share).where(F.col("share") >= LEAST_SHARE)
    most = F.max("share").over(Window.partitionBy("gram"))
    rows = common.withColumn("most", most).where(F.col("share") >= LEAST_RATIO * F.col("most")).select("lang", "gram").toPandas()
    languages = tuple(sorted(rows.lang.unique()))
    size = 1 << max(10, int(16 * len(rows)).bit_length())
    slots = np.zeros((size, -(-max(len(languages), 1) // 8)), dtype=np.uint8)
    gram, lang_no = rows.gram.to_numpy(np.int64), np.searchsorted(languages, rows.lang) if len(rows) else np.zeros(0, int)
    for place in _places(gram, size):
        np.bitwise_or.at(slots, (place, lang_no // 8), (1 << (lang_no % 8)).astype(np.uint8))
    filled = np.unpackbits(slots, axis=1, bitorder="little").mean(axis=0)[: len(languages)]
    return LanguageFilter(languages, slots, filled**HASHES)


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _shares(model: LanguageFilter, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its number of letters and the corrected share of each language."""
    gram, letters = _trigrams(texts)
    found = np.full((len(gram), model.slots.shape[1]), 255, dtype=np.uint8)
    for place in _places(gram, len(model.slots)):
        found &= model.slots[place]
    row = np.repeat(np.arange(len(texts)) * 256, letters)
    hits = np.concatenate(
        [np.bincount(row + column, minlength=256 * len(texts)).reshape(-1, 256) @ _BITS for column in found.T], axis=1
    )[:, : len(model.languages)]
    share = hits / np.maximum(letters, 1)[:, None]
    return letters, np.clip((share - model.chance) / (1 - model.chance), 0, 1)


def predict(docs: DataFrame, model: LanguageFilter, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score``: the likeliest language and the share of the text that speaks for it.

    A null text or one without a letter is ``und`` with score 0, and so is any
    text if no language was learned. Of equal scores the language that sorts
    first wins. Whole texts count; other columns are neither read nor returned.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in slices(texts, TEXT_HELD):
                letters, shares = _shares(model, texts[part])
                if model.languages:
                    best = np.where(letters > 0, shares.argmax(axis=1), len(model.languages))
                    score = shares.max(axis=1)
                else:
                    best, score = np.zeros(len(letters), int), np.zeros(len(letters))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start : part.stop], pa.array(names[best], pa.string()), pa.array(score)],
                    names=[key, "lang_pred", "score"],
                )

    return docs.select(key, text).mapInArrow(predicted, f"`{key}` {kind}, lang_pred string, score double")


def accepted(docs: DataFrame, model: LanguageFilter, least_score: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in a known language with ``least_score`` or more.

    If no language was learned, every text with a letter stays.
    """
    column = docs.columns.index(text)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(column).to_pylist()
            keep = [np.zeros(0, bool)]
            for part in slices(texts, TEXT_HELD):
                letters, shares = _shares(model, texts[part])
                known = shares.max(axis=1, initial=0) >= least_score if model.languages else True
                keep.append((letters > 0) & known)
            yield batch.filter(pa.array(np.concatenate(keep)))

    return docs.mapInArrow(chosen, docs.schema)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from three quarters of the labelled ones.

    A document is held out of learning when the CRC-32 of its ``doc_id``, as
    text, leaves 2 when divided by 4.
    """
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.where(~_held_out()))
    return predict(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
