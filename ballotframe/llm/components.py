"""Connected components of a graph of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them and the node.

    A large star moves the neighbours above the node, a small one the node and
    those below it. Either keeps the components and brings links nearer to their
    smallest node.
    """
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = links.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links`` (``a``, ``b``).

    The root itself has no row unless it is linked to; treat a missing node as
    its own root. Each turn is written under ``folder``, so a lost executor costs
    one turn at most.
    """
    spark, turn, before = links.sparkSession, 0, None
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        path = f"{folder}/components_{turn}"
        _star(_star(links, large=True), large=False).write.parquet(path)
        links = spark.read.parquet(path)
        now = tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = now, turn + 1
