"""Mix sources to target weights by highest-quotient apportionment.

The mix is measured in equal blocks of words. Each source gets whole blocks in
proportion to its target, by the divisors 1, 3, 5, ... (Sainte-Laguë), and
passes them on to its shards the same way. Each shard then chooses its blocks by
itself: its documents stand in a seeded random order on a line, and the blocks
are taken from a seeded place on, going round as often as the quota asks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotframe.sources.tables import read_table, run_dir

#: Weights of the sources in order of their names, again and again.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input, and how often a text may be used.
MIX_SHARE, MOST_REPEATS = 1.5, 2
BLOCK_WORDS = 64
#: Words of a shard on average, and shards of a source at most: a larger source has larger shards.
SHARD_WORDS, SHARDS = 1 << 18, 4096
WORD, SPACE = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]*"


def apportion(claims: DataFrame, by: list[str], claim: str, seats: str) -> DataFrame:
    """Share out each group's ``seats`` over its rows in proportion to ``claim``: adds ``quota``.

    Of all quotients ``claim / (2k + 1)`` the highest win a seat each. Those that
    surely win are counted in closed form; only the few that are near the last
    seat, at most four for each row, are ranked. ``row_id`` must name the rows of
    a group and breaks ties.
    """
    group = Window.partitionBy(*by)
    share = F.col(claim) / F.nullif(F.sum(claim).over(group), F.lit(0))
    rows = F.count("*").over(group)

    def won(total: Column) -> Column:
        return F.greatest(F.floor((F.coalesce(share * total, F.lit(0.0)) + 1) / 2), F.lit(0))

    sure = claims.withColumn("sure", F.greatest(won(2 * F.col(seats) - rows) - 1, F.lit(0))).withColumn(
        "possible", F.when(F.col(claim) > 0, won(2 * F.col(seats) + rows) + 1).otherwise(0)
    )
    left = F.col(seats) - F.sum("sure").over(group)
    tried = sure.withColumn("left", left).where("possible > sure").select(
        *by, "row_id", "left", claim, F.explode(F.sequence("sure", F.col("possible") - 1)).alias("k")
    )
    quotient = F.col(claim) / (2 * F.col("k") + 1)
    order = Window.partitionBy(*by).orderBy(quotient.desc(), "row_id", "k")
    extra = (
        tried.withColumn("place", F.row_number().over(order)).where("place <= left")
        .groupBy(*by, "row_id").agg(F.count("*").alias("extra"))
    )
    return (
        sure.join(extra, [*by, "row_id"], "left")
        .withColumn("quota", F.col("sure") + F.coalesce("extra", F.lit(0)))
        .drop("sure", "possible", "extra")
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, its number ``source_id``, ``source_size`` and ``target`` in words.

    Sources in order of their names, null last, share ``MIX_SHARE`` of all words
    by ``WEIGHTS``. A target stops at ``MOST_REPEATS`` times its source's size and
    the others share the excess by weight. So each is the smaller of that limit
    and a common level times its weight; the level is the largest that follows
    from taking the sources with the lowest limits for weight as full.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_id", F.row_number().over(order))
        .withColumn("weight", F.element_at(weights, (F.col("source_id") - 1) % len(WEIGHTS) + 1))
        .withColumn("most", MOST_REPEATS * F.col("source_size"))
    )
    every = Window.partitionBy(F.lit(0))
    filling = every.orderBy(F.col("most") / F.col("weight"), "source_id")
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (MIX_SHARE * F.sum("source_size").over(every) - before) / after
    return (
        sources.withColumn("reached", level)
        .withColumn("target", F.least(F.col("most").cast("double"), F.max("reached").over(every) * F.col("weight")))
        .select("source", "source_id", "source_size", "target")
    )


def _overlap(begin: Column, end: Column) -> Column:
    """Where the document's words on the shard's line, from ``line_start``, meet a chosen run of the line."""
    first = F.greatest(begin, F.col("line_start")) - F.col("line_start")
    last = F.least(end, F.col("line_start") + F.col("size")) - F.col("line_start")
    return F.struct(first.alias("first"), F.greatest(last, first).alias("last"))


def mix(docs: DataFrame, seed: int = 1, key: str = "doc_id") -> DataFrame:
    """How much of each document the mix takes: one row per document.

    Returns ``doc_id``, ``size`` in words (0 for a null text), ``source_size`` and
    ``target`` of its source, ``taken`` in words with repeats counted, and
    ``ranges``, the word ranges that are taken, a range for each repeat. A
    source's ``taken`` differs from its target by about half a block; no document
    is taken more than twice. Reruns agree. Other columns are not read; rows that
    repeat a ``doc_id`` are mixed as documents of their own. Name a ``key`` that
    tells such rows apart to have it returned too.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "mixing")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    # Documents without an id take their place by their text, or they would all share one.
    position = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    docs.select("doc_id", "source", size.alias("size"), position.alias("position"), F.col(key).alias("row_key")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS).cast("long")
    targets = source_targets(sizes).withColumn("row_id", F.col("source_id")).withColumn("seats", blocks)
    apportion(targets.withColumn("all", F.lit(0)), ["all"], "target", "seats").select(
        F.col("source").alias("quota_source"), "source_id", "source_size", "target", F.col("quota").alias("blocks")
    ).write.parquet(f"{folder}/quotas")
    quotas = spark.read.parquet(f"{folder}/quotas")

    shards = F.least(F.ceil(F.col("source_size") / SHARD_WORDS) + 1, F.lit(SHARDS))
    placed = (
        sizes.join(quotas, F.col("source").eqNullSafe(F.col("quota_source")))
        .withColumn("shard", F.pmod("position", shards))
    )
    by_shard = placed.groupBy("source_id", "shard", "blocks").agg(F.sum("size").alias("shard_size"))
    shard_quotas = apportion(by_shard.withColumn("row_id", F.col("shard")), ["source_id"], "shard_size", "blocks")

    line = Window.partitionBy("source_id", "shard").orderBy(F.xxhash64("position"), "doc_id", "row_key")
    words = F.least(F.col("quota") * BLOCK_WORDS, MOST_REPEATS * F.col("shard_size"))
    length = F.greatest("shard_size", F.lit(1))
    lined = (
        placed.drop("blocks")
        .withColumn("line_start", F.sum("size").over(line) - F.col("size"))
        .join(shard_quotas.select("source_id", "shard", "shard_size", "quota"), ["source_id", "shard"])
        .withColumn("rounds", F.floor(words / length))
        .withColumn("rest", words - F.col("rounds") * length)
        .withColumn("start", F.pmod(F.xxhash64(F.lit(seed), "source_id", "shard"), length))
    )
    whole = F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("last"))
    parts = F.array(
        _overlap(F.col("start"), F.least(F.col("start") + F.col("rest"), length)),
        _overlap(F.lit(0).cast("long"), F.col("start") + F.col("rest") - length),
    )
    ranges = F.filter(F.concat(F.array_repeat(whole, F.col("rounds").cast("int")), parts), lambda r: r["last"] > r["first"])
    taken = F.aggregate("ranges", F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"])
    return lined.withColumn("ranges", ranges).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "ranges",
        *([F.col("row_key").alias(key)] if key != "doc_id" else []),
    )


def mixed_texts(docs: DataFrame, seed: int = 1, key: str = "doc_id") -> DataFrame:
    """The mix itself: a row with the columns of ``docs`` for each range taken, with that range as its text.

    A whole text stays as it is. A document that the mix leaves out has no row.
    No two rows of ``docs`` may have the same ``key``.
    """
    ranges = mix(docs, seed, key).select(F.col(key).alias("mixed_id"), "size", F.explode("ranges").alias("range"))
    words = F.regexp_extract_all("text", F.lit(WORD + SPACE), F.lit(0))
    part = F.concat_ws("", F.slice(words, F.col("range.first").cast("int") + 1, (F.col("range.last") - F.col("range.first")).cast("int")))
    text = F.when(F.col("range.last") - F.col("range.first") == F.col("size"), F.col("text")).otherwise(part)
    joined = docs.join(ranges, docs[key].eqNullSafe(F.col("mixed_id")))
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source."""
    return mix(read_table(spark, data_dir, "documents")).drop("ranges")
