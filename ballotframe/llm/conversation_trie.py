"""Find what conversations share from their beginning on, as a trie of their turns.

Conversations that begin with the same turns share a node for each of them, so a
model needs to read that beginning only once. A node is known by a 120-bit sum of
hashes of its turns with their places. The sum up to a turn is a running total, and
so the nodes of all conversations are found at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotframe.llm.running import running, slices_in_order
from ballotframe.llm.tree_totals import subtree_totals
from ballotframe.sources.tables import run_dir

#: Conversations that end at one node are listed in blocks of as many successive ids.
BLOCK_BITS = 12
KEY = ("depth", "high", "low")


def _part(digest: Column, begin: int) -> Column:
    """Sixty bits of a hexadecimal digest."""
    return F.conv(F.substring(digest, begin, 15), 16, 10).cast("long")


def _steps(turns: DataFrame, folder: str) -> DataFrame:
    """For each turn its node's key, its parent's key and the bytes of its text, without the text itself."""
    filled = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = ["turn", "role", "text"]
    said = F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(" "), "role", "text"), 256)
    sliced = slices_in_order(filled, "conv_id", order, f"{folder}/turns").select(
        "conv_id", "slice", *order, said.alias("said"), F.octet_length("text").cast("long").alias("bytes")
    )
    placed = running(sliced, "conv_id", order, {"depth": ("sum", F.lit(1))}).select("conv_id", "slice", "depth", "said", "bytes")
    placed.write.parquet(f"{folder}/placed")
    own = F.sha2(F.concat_ws(" ", "depth", "said"), 256)
    hashed = turns.sparkSession.read.parquet(f"{folder}/placed").withColumn("own", own).select(
        "conv_id", "slice", "depth", "bytes", _part(F.col("own"), 1).alias("own_high"), _part(F.col("own"), 16).alias("own_low")
    )
    summed = running(hashed, "conv_id", ["depth"], {k: ("bit_xor", F.col(f"own_{k}")) for k in ("high", "low")})
    return summed.select(
        "conv_id", *KEY, "bytes", *[F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"up_{k}") for k in ("high", "low")]
    )


def _hash_of_ids(ends: DataFrame) -> DataFrame:
    """``KEY`` and ``ends_sha256``, the SHA-256 of the ``conv_id`` that end there, ascending and joined by commas.

    The ids come in blocks, in order, so a node at which very many conversations end
    is hashed bit by bit and never held.
    """
    blocks = ends.groupBy(*KEY, F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        done: list[tuple] = []
        for batch in batches:
            for *key, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if key == last:
                    digest.update(b"," + ids.encode())
                else:
                    if digest:
                        done.append((*last, digest.hexdigest()))
                    last, digest = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), names=[*KEY, "ends_sha256"])
                done = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*last, digest.hexdigest())], names=[*KEY, "ends_sha256"])

    ordered = blocks.repartition(*KEY).sortWithinPartitions(*KEY, "block").select(*KEY, "ids")
    return ordered.mapInArrow(hashed, "depth long, high long, low long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in the
    order of ``turn``, null first, and equal ones in that of role and text; a null role
    or text is an empty one. ``conversations`` lists all ``conv_id`` if some have no
    turns. Turns without a ``conv_id`` belong to no conversation. Repeated turns
    count each time.

    A node is a member of every conversation that begins with its turns, and is named
    by the smallest ``conv_id`` among them and its ``depth`` in turns. Returns these,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    below it, ``saved_tokens`` (the bytes of text below it that needn't be read
    again) and ``ends_sha256``, a hash of the conversations that end at it. No
    conversations give no rows.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "conversation_trie")
    members = (turns if conversations is None else conversations).where("conv_id is not null").select("conv_id").distinct()
    _steps(turns, folder).write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")

    nothing = [F.lit(0).cast("long").alias(c) for c in (*KEY, "bytes")]
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        "conv_id", *nothing, "n_convs", *[F.lit(None).cast("long").alias(f"up_{k}") for k in ("high", "low")]
    )
    grouped = steps.groupBy(*KEY).agg(F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("conv_id", "bytes", "up_high", "up_low")])
    parent = F.struct((F.col("depth") - 1).alias("depth"), F.col("up_high").alias("high"), F.col("up_low").alias("low"))
    grouped.unionByName(root).select(
        F.struct(*KEY).alias("node"), F.when(F.col("depth") > 0, parent).alias("parent"), "conv_id", "n_convs",
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    ).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    sums = {"n_leaves": "if(children = 0, 1L, 0L)", "saved_tokens": "own.saved"}
    totals = subtree_totals(nodes.select("node", "parent", "saved"), sums, folder)

    last = steps.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("last"))
    ends = members.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{k}", F.lit(0)).alias(k) for k in KEY])
    return spark.sql("""
        WITH found AS (
            SELECT node, any_value(own, true) AS own, sum(child) AS n_children, any_value(total, true) AS total, any_value(ends_sha256, true) AS ends_sha256
            FROM (
                SELECT stack(2, node, struct(parent, conv_id, n_convs), 0L, parent, null, 1L) AS (node, own, child), null AS total, null AS ends_sha256
                FROM {nodes}
                UNION ALL SELECT node, null, 0L, struct(n_leaves, saved_tokens), null FROM {totals}
                UNION ALL SELECT struct(depth, high, low), null, 0L, null, ends_sha256 FROM {hashes})
            WHERE node IS NOT NULL GROUP BY node)
        SELECT own.conv_id, found.node.depth, above.conv_id AS parent_conv_id, own.n_convs, n_children, total.n_leaves, total.saved_tokens,
            coalesce(ends_sha256, sha2('', 256)) AS ends_sha256
        FROM found LEFT JOIN {nodes} above ON found.own.parent = above.node
    """, nodes=nodes, totals=totals, hashes=_hash_of_ids(ends))
