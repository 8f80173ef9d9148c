"""Find near copies by improved consistent weighted sampling.

A document is a bag of shingles of five words, each weighing its number times
the logarithm of how rare it is among all distinct texts. Consistent weighted
sampling draws shingles so that two documents draw the same one with a
probability equal to their weighted Jaccard similarity. Documents that agree on
all samples of a band are compared exactly.

What a large group of near copies shares is common, so it weighs little. For
that reason texts are also sampled and compared with all shingles weighing alike.

Within a band's bucket all documents are compared with each other. In a large
bucket they first meet a leader, the document that meets most others over all
bands: among altered copies, that is their original. Those like it are linked
already, so only the rest are compared with everyone, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.llm.components import connected
from ballotframe.llm.words import hash_words, mix, slices
from ballotframe.sources.tables import read_table, run_dir

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Two documents of the least similarity meet in no band once in five thousand times.
BANDS, BAND_SAMPLES = 16, 4
SAMPLES = BANDS * BAND_SAMPLES
#: Slots that document frequencies are counted in, and the share of documents from which a shingle
#: is common. Rarer ones weigh alike, so what else falls into their slots doesn't matter.
SLOTS, COMMON = 1 << 20, 0.01
RAREST = np.float32(1 - np.log(COMMON))
#: Sampling rounds weights to steps of an eighth in their natural logarithm; the comparison doesn't.
STEPS_PER_E, WEIGHT_STEPS = 8, 128
#: Bits of the map of documents that share a bucket: 4 MB, however many documents there are.
MAP_BITS = 1 << 25
#: Entries of a bucket that one task compares with each other, or about so many in two blocks of a larger bucket.
FEW = 1000
#: Characters of text, and shingles of one document, handled at a time.
TEXT_HELD, SHINGLES_HELD = 1 << 19, 1024


def _shingles(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """For each text its distinct shingles, how often each occurs, and a digest of all its words.

    A text of fewer than five words is one shingle; one without words has none.
    """
    for part in slices(texts, TEXT_HELD):
        words, counts = hash_words(texts[part])
        ends = np.cumsum(counts)
        rolled = np.zeros(len(words), np.uint64)
        for k in range(SHINGLE_WORDS):
            left = max(len(words) - k, 0)
            rolled[:left] = rolled[:left] * np.uint64(0x9E3779B97F4A7C15) + words[k:]
        for end, n in zip(ends.tolist(), counts.tolist()):
            own = words[end - n : end]
            if n >= SHINGLE_WORDS:
                found, times = np.unique(mix(rolled[end - n : end - SHINGLE_WORDS + 1]), return_counts=True)
            else:
                found = mix((own * np.arange(1, 2 * n, 2, dtype=np.uint64)).sum(keepdims=True)) if n else own
                times = np.ones(len(found), np.int64)
            yield found, times, _digest(own)


def _digest(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def _repeated(docs: DataFrame, folder: str) -> DataFrame:
    """The ``text`` of which others have the same words, once each, and the number of the others as ``copies``."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, digests = batch.column(1).to_pylist(), []
            for part in slices(texts, TEXT_HELD):
                words, counts = hash_words(texts[part])
                digests += [_digest(words[end - n : end]) for end, n in zip(np.cumsum(counts).tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], names=["id", "words_digest"])

    digests = docs.select("id", "text").mapInArrow(digested, "id long, words_digest binary")
    groups = digests.groupBy("words_digest").agg(F.min("id").alias("id"), (F.count("*") - 1).alias("copies"))
    groups.where("copies > 0").select("id", "copies").write.parquet(f"{folder}/repeated")
    found = docs.sparkSession.read.parquet(f"{folder}/repeated")
    return _among(docs, found).join(found, "id").select("text", "copies")


def rarity(docs: DataFrame, folder: str) -> np.ndarray:
    """The weight of the shingles in each slot, from the number of distinct texts that have them.

    All texts are counted, and what the copies among them added is taken off.
    """
    parts = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(SLOTS, np.int32), 0
        for batch in batches:
            for (found, _, _), times in zip(_shingles(batch.column(0).to_pylist()), batch.column(1).to_pylist()):
                np.add.at(total, (found & np.uint64(SLOTS - 1)).astype(np.int64), times)
                n += times
        blobs = [x.tobytes() for x in np.split(total, parts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts), pa.int32()), pa.array([n] * parts), pa.array(blobs, pa.binary())],
            names=["part", "documents", "counts"],
        )

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(SLOTS // parts, np.int64)
        for x in table["counts"]:
            total += np.frombuffer(x.as_buffer(), np.int32)
        n = sum(table["documents"].to_pylist())
        return pa.table({"part": [key[0]], "documents": pa.array([n]), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, documents long, counts binary"
    every = docs.select("text", F.lit(1).cast("long").alias("times"))
    counted = every.unionByName(_repeated(docs, folder).select("text", (-F.col("copies")).alias("times")))
    rows = sorted(counted.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect())
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in rows]) if rows else np.zeros(SLOTS, np.int64)
    n = max(rows[0].documents if rows else 0, 1)
    return (1 + np.log(n / np.clip(counts, COMMON * n, n))).astype(np.float32)


def _weights(found: np.ndarray, times: np.ndarray, rare: np.ndarray) -> np.ndarray:
    return times * rare[(found & np.uint64(SLOTS - 1)).astype(np.int64)]


@cache
def _draws() -> tuple[np.ndarray, ...]:
    """A multiplier for each sample, 2**16 draws of (r, ln c, b), and their values at each step of ln w.

    r and c come from Gamma(2, 1) and b from [0, 1). At weight w a draw's value is
    ln c - r * (t - b + 1) with the level t = floor(ln w / r + b).
    """
    random = np.random.default_rng(9)
    multipliers = random.integers(1, 1 << 63, SAMPLES, dtype=np.uint64)[:, None] | np.uint64(1)
    r, c = random.gamma(2, size=(2, 1 << 16)).astype(np.float32)
    b = random.random(1 << 16, dtype=np.float32)
    log_w = np.arange(WEIGHT_STEPS, dtype=np.float32)[:, None] / STEPS_PER_E
    values = np.log(c) - r * (np.floor(log_w / r + b) - b + 1)
    return multipliers, r, b, values.ravel()


def _sample(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The consistent samples of one document: for each, a hash of the drawn shingle and its level.

    A shingle's hash picks one draw for each sample, always the same. The shingle
    with the smallest value is drawn, of equal ones that with the smallest hash.
    """
    multipliers, r, b, values = _draws()
    least, drawn = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    steps = np.clip(np.rint(np.log(weights) * STEPS_PER_E), 0, WEIGHT_STEPS - 1).astype(np.int64)
    for at in range(0, len(found), SHINGLES_HELD):
        own, step = found[at : at + SHINGLES_HELD], steps[at : at + SHINGLES_HELD]
        place = own * multipliers
        place >>= np.uint64(48)
        place = place.view(np.int64)
        place += step << 16
        value = values.take(place)
        best, each = value.argmin(axis=1), np.arange(SAMPLES)
        draw = place[each, best] & 0xFFFF
        level = np.floor(step[best] / np.float32(STEPS_PER_E) / r[draw] + b[draw]).astype(np.int64)
        shingle = mix(own[best] + level.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        drawn = np.where(value[each, best] < least, shingle, drawn)
        least = np.minimum(value[each, best], least)
    return drawn


def signatures(docs: DataFrame, rare: np.ndarray) -> DataFrame:
    """``row``, ``id``, ``words_digest`` and ``buckets``, the hash of each band's samples; no buckets without words."""
    turn = np.arange(1, BANDS + 1, dtype=np.uint64)

    def banded(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        band = turn.copy()
        for column in _sample(found, weights).reshape(BANDS, BAND_SAMPLES).T:
            band = mix(band * np.uint64(0x9E3779B97F4A7C15) + column)
        return band.view(np.int64)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, buckets = [], []
            for found, times, digest in _shingles(batch.column(1).to_pylist()):
                own = np.zeros(0, np.int64)
                if len(found):
                    weights, even = _weights(found, times, rare), np.full(len(found), RAREST)
                    own = banded(found, weights)
                    # Most texts have only rare shingles, once each: both samplings are the same.
                    if not np.allclose(weights, even):
                        own = np.union1d(own, banded(found, even))
                digests.append(digest)
                buckets.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                names=["row", "id", "words_digest", "buckets"],
            )

    row = docs.select("row").schema[0].dataType.simpleString()
    return docs.select("row", "text", "id").mapInArrow(signed, f"row {row}, id long, words_digest binary, buckets array<long>")


def _alike(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> bool:
    """Whether two bags, given as distinct shingles and their weights, have the least similarity or more, weighted or plain."""
    _, a, b = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    common = np.minimum(one[1][a], other[1][b]).sum(dtype=np.float64)
    weighted = common >= SIMILARITY * (one[1].sum(dtype=np.float64) + other[1].sum(dtype=np.float64) - common)
    return bool(weighted or len(a) >= SIMILARITY * (len(one[0]) + len(other[0]) - len(a)))


def _bag(text: str | None, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    (found, times, _), = _shingles([text])
    return found, _weights(found, times, rare)


def _similar(pairs: DataFrame, docs: DataFrame, rare: np.ndarray) -> DataFrame:
    """The rows of ``pairs`` (``id``, ``leader``) whose texts are alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, theirs = None, None
        for batch in batches:
            _, leaders, texts, others = (c.to_pylist() for c in batch.columns)
            kept = []
            for row, leader in enumerate(leaders):
                if leader != last:
                    last, theirs = leader, _bag(others[row], rare)
                if _alike(_bag(texts[row], rare), theirs):
                    kept.append(row)
            alike = pa.array(kept, pa.int64())
            yield pa.RecordBatch.from_arrays([c.take(alike) for c in batch.columns[:2]], names=["id", "leader"])

    theirs = docs.select(F.col("id").alias("leader"), F.col("text").alias("leader_text"))
    joined = pairs.join(docs, "id").join(theirs, "leader")
    return joined.select("id", "leader", "text", "leader_text").mapInArrow(compare, "id long, leader long")


def _alike_pairs(bags: list[tuple[np.ndarray, np.ndarray]], begin: int = 0) -> Iterator[tuple[int, int]]:
    """Pairs of alike bags that join all that are alike, directly or by others.

    Each bag from ``begin`` on looks its shingles up in lists of the bags that
    have them, and is compared with those before it.
    """
    sizes = np.array([len(found) for found, _ in bags])
    found, weight = (np.concatenate(x) for x in zip(*bags))
    order = np.argsort(found, kind="stable")
    found, weight, owner = found[order], weight[order], np.repeat(np.arange(len(bags)), sizes)[order]
    total, group = np.array([w.sum(dtype=np.float64) for _, w in bags]), np.arange(len(bags))
    for i, (own, own_weight) in enumerate(bags[begin:], begin):
        common, shared = np.zeros(len(bags)), np.zeros(len(bags), np.int64)
        for at in range(0, len(own), SHINGLES_HELD):
            part = own[at : at + SHINGLES_HELD]
            first, last = np.searchsorted(found, part), np.searchsorted(found, part, side="right")
            n = last - first
            place = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            least = np.minimum(weight[place], np.repeat(own_weight[at : at + SHINGLES_HELD], n))
            common += np.bincount(owner[place], least, minlength=len(bags))
            shared += np.bincount(owner[place], minlength=len(bags))
        weighted = common[:i] >= SIMILARITY * (total[i] + total[:i] - common[:i])
        for j in np.flatnonzero(weighted | (shared[:i] >= SIMILARITY * (sizes[i] + sizes[:i] - shared[:i]))):
            if group[i] != group[j]:
                group[group == group[i]] = group[j]
                yield i, int(j)


def _settled(entries: DataFrame, docs: DataFrame, rare: np.ndarray) -> DataFrame:
    """Links that join each ``open`` document with all alike ones of its ``bucket`` and ``block``."""

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by("open")
        ids, begin = table["id"].to_pylist(), table["open"].to_pylist().index(True)
        bags = [_bag(t.as_py(), rare) for t in table["text"]]
        links = [(ids[i], ids[j]) for i, j in _alike_pairs(bags, begin)]
        return pa.table({"id": pa.array([x for x, _ in links], pa.int64()), "leader": pa.array([x for _, x in links], pa.int64())})

    opened = entries.groupBy("bucket", "block").agg(F.max("open").alias("any")).where("any").drop("any")
    return (
        entries.join(opened, ["bucket", "block"]).join(docs, "id")
        .groupBy("bucket", "block").applyInArrow(settle, "id long, leader long")
    )


def _whole(entries: DataFrame) -> DataFrame:
    """Small buckets as one block each, all open. Of buckets with the same documents one is enough."""
    sets = entries.groupBy("bucket").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    sets = sets.groupBy("ids").agg(F.min("bucket").alias("bucket"))
    return sets.select("bucket", F.lit(0).cast("long").alias("block"), F.explode("ids").alias("id"), F.lit(True).alias("open"))


def _blocks(entries: DataFrame, unlike: DataFrame) -> DataFrame:
    """Blocks in which each entry of ``unlike``, open there, meets every entry of its large bucket once."""
    size = FEW // 2
    rest = unlike.groupBy("bucket").agg(F.ceil(F.count("*") / size).alias("rows"))
    columns = F.ceil(F.col("met") / size)
    row, column = F.pmod(F.xxhash64("id"), F.col("rows")), F.pmod(F.xxhash64("id"), columns)
    every_row, every_column = F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), F.sequence(F.lit(0).cast("long"), columns - 1)
    asking = unlike.join(rest, "bucket").select(
        "bucket", F.explode(F.transform(every_column, lambda c: row * columns + c)).alias("block"), "id", F.lit(True).alias("open")
    )
    asked = entries.join(rest, "bucket").select(
        "bucket", F.explode(F.transform(every_row, lambda r: r * columns + column)).alias("block"), "id", F.lit(False).alias("open")
    )
    return asking.unionByName(asked).groupBy("bucket", "block", "id").agg(F.max("open").alias("open"))


def _among(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """The ``id`` and ``text`` of the documents whose ``id`` is in ``entries``, each once.

    A broadcast bitmap of hashed ids turns most others away before any text is
    shuffled to the exact join. The fuller the map, the fewer it turns away.
    """
    slot = F.xxhash64("id").bitwiseAND(F.lit(MAP_BITS - 1))
    part, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = entries.select(part.alias("part"), place.alias("place")).repartition("part")
    bitmap = marks.groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    likely = docs.join(F.broadcast(bitmap), (part == F.col("part")) & marked).groupBy("id").agg(F.min("text").alias("text"))
    # An inner join: Spark would move a semi join below the one with the map.
    return likely.join(entries.select("id").distinct(), "id")


def _links(entries: DataFrame, docs: DataFrame, rare: np.ndarray, folder: str) -> DataFrame | None:
    """Verified links between documents that share a bucket; ``entries`` has ``bucket`` and ``id``."""
    spark = docs.sparkSession
    shared = entries.groupBy("bucket").agg(F.count("*").alias("met")).where("met > 1")
    entries.join(shared, "bucket").write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    if entries.isEmpty():
        return None
    # Most documents meet no other. The texts of those that do are set aside, so that later joins move only them.
    _among(docs, entries).write.parquet(f"{folder}/texts")
    docs = spark.read.parquet(f"{folder}/texts")
    _settled(_whole(entries.where(F.col("met") <= FEW)), docs, rare).write.parquet(f"{folder}/settled")
    found, large = [f"{folder}/settled"], entries.where(F.col("met") > FEW)
    if not large.isEmpty():
        popular = entries.groupBy("id").agg(F.sum("met").alias("popularity"))
        leaders = large.join(popular, "id").groupBy("bucket").agg(
            F.max(F.struct("popularity", (-F.col("id")).alias("smaller"))).alias("first")
        ).select("bucket", (-F.col("first.smaller")).alias("leader"))
        led = large.join(leaders, "bucket").where("id <> leader")
        _similar(led.select("id", "leader").distinct(), docs, rare).write.parquet(f"{folder}/led")
        unlike = led.join(spark.read.parquet(f"{folder}/led"), ["id", "leader"], "left_anti")
        _settled(_blocks(large, unlike), docs, rare).write.parquet(f"{folder}/blocks")
        found += [f"{folder}/led", f"{folder}/blocks"]
    return spark.read.schema("id long, leader long").parquet(*found)


def near_copies(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Group documents whose texts have a Jaccard similarity of 0.8 or more, weighted or plain, directly or by links.

    One row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest ``doc_id`` of
    its group, null only if all are), ``group_size`` and ``kept``, true for one row
    of each group, and the column ``key`` if one is named. Case A-Z and white space
    don't matter. Texts with the same words are one text; that includes null and
    empty ones. Other columns are not read.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near_dedup")
    # Texts are known by a hash, as a doc_id can be null or stand for several.
    texts = docs.select(F.xxhash64("text").alias("id"), "text")
    rare = rarity(texts, folder)
    named = F.struct("doc_id", *([F.col(key).alias("key")] if key else []))
    signed = signatures(docs.select(named.alias("row"), F.xxhash64("text").alias("id"), "text"), rare)
    # Once written, the numbers of the rows stay as they are.
    signed.select(F.monotonically_increasing_id().alias("row_id"), "row.*", "id", "words_digest", "buckets").write.parquet(
        f"{folder}/signatures"
    )
    signed = spark.read.parquet(f"{folder}/signatures")
    first = signed.groupBy("words_digest").agg(F.min(F.struct("id", "buckets")).alias("first"))
    entries = first.select(F.explode("first.buckets").alias("bucket"), F.col("first.id").alias("id"))
    links = _links(entries, texts, rare, folder)
    members = signed.drop("id", "buckets").join(first.select("words_digest", F.col("first.id").alias("text_id")), "words_digest")
    if links is None:
        grouped = members.withColumn("root", F.col("text_id"))
    else:
        groups = connected(links.select(F.col("id").alias("a"), F.col("leader").alias("b")), folder)
        grouped = members.join(groups.select(F.col("node").alias("text_id"), F.col("root").alias("least")), "text_id", "left").withColumn(
            "root", F.coalesce("least", "text_id")
        )
    sizes = grouped.groupBy("root").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("first"),
    )
    return grouped.join(sizes, "root").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("first.row_id")).alias("kept"),
        *([F.col("key").alias(key)] if key else []),
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near copies among all documents."""
    return near_copies(read_table(spark, data_dir, "documents"))
