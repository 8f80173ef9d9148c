"""Linking rows of the same person across elections.

People are nodes keyed by name and reading without white space; either may be
missing. Two nodes are linked when they share a blocking key:

* the same written name (reading variants),
* the same reading and family name (given-name spelling variants),
* the same reading and given name (family-name spelling variants).

Each block links its members to the block's smallest node (a star, never
all pairs), and connected components over those links give a person id
by label propagation. Each round is checkpointed to the shared folder, so
the lineage stays short and a lost executor only repeats one round. The rows
themselves are written there first, as every step reads them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.functions.text import remove_all_whitespace
from ballotframe.plans.load import deduplicated_candidates
from ballotframe.sources.tables import run_dir, shared_dir


def person_nodes(b: DataFrame) -> DataFrame:
    """Rows with a name or a reading, with their node id and blocking parts."""
    rows = b.where(F.col("name").isNotNull() | F.col("yomi").isNotNull()).withColumns(
        {
            "name_key": remove_all_whitespace("name"),
            "yomi_key": remove_all_whitespace("yomi"),
            "last_key": remove_all_whitespace("lastname"),
            "first_key": remove_all_whitespace("firstname"),
        }
    )
    return rows.withColumn("node", F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in ("name_key", "yomi_key")]))


def star_edges(nodes: DataFrame) -> DataFrame:
    """Edges from every node to the smallest node of each block it belongs to, both directions."""
    blocks = [
        ("name", [F.col("name_key")]),
        ("reading_family", [F.col("yomi_key"), F.col("last_key")]),
        ("reading_given", [F.col("yomi_key"), F.col("first_key")]),
    ]
    distinct = nodes.select("node", "name_key", "yomi_key", "last_key", "first_key").distinct()
    edges = None
    for kind, parts in blocks:
        present = F.lit(True)
        for p in parts:
            present = present & F.coalesce(F.length(p) > 0, F.lit(False))
        keyed = distinct.where(present).select(
            "node", F.concat_ws("\u0001", F.lit(kind), *parts).alias("block")
        )
        hub = keyed.groupBy("block").agg(F.min("node").alias("hub"))
        e = keyed.join(hub, "block").where(F.col("node") != F.col("hub")).select(
            F.col("node").alias("src"), F.col("hub").alias("dst")
        )
        edges = e if edges is None else edges.unionByName(e)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component (min-label propagation).

    Runs until no label changes; the number of rounds is bounded by the
    component diameter, which star edges keep small.
    """
    shared_dir(spark)
    edges = edges.checkpoint()
    labels = vertices.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offers = edges.join(labels, edges.src == labels.node).groupBy(F.col("dst").alias("node")).agg(
            F.min("label").alias("offer")
        )
        updated = labels.join(offers, "node", "left").select(
            "node", F.least("label", "offer").alias("label"), (F.col("offer") < F.col("label")).alias("changed")
        ).checkpoint()
        labels = updated.select("node", "label")
        if updated.where("changed").isEmpty():
            return labels


def candidate_identity_of(spark: SparkSession, b: DataFrame) -> DataFrame:
    """Every row of ``b`` with its ``person_id`` and the number of that person's ``variants``.

    A row with neither name nor reading is nobody in particular: both are NULL.
    """
    payload = ["election_year", "district_code", "name", "yomi", "party_normalized", "votes"]
    staged = f"{run_dir(spark, 'candidate_identity')}/rows"
    b.select(*payload, "lastname", "firstname").write.parquet(staged)
    b = spark.read.parquet(staged)
    nodes = person_nodes(b)
    vertices = nodes.select("node").distinct()
    labels = connected_components(spark, vertices, star_edges(nodes))
    people = labels.groupBy("label").agg(F.count(F.lit(1)).alias("variants"))
    known = nodes.join(labels, "node").join(people, "label").select(
        *payload, F.col("label").alias("person_id"), F.col("variants").cast("long").alias("variants")
    )
    unknown = b.where(F.col("name").isNull() & F.col("yomi").isNull()).select(
        *payload, F.lit(None).cast("string").alias("person_id"), F.lit(None).cast("long").alias("variants")
    )
    return known.unionByName(unknown)


def candidate_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate row with a person id shared by its spacing, reading and spelling variants."""
    return candidate_identity_of(spark, deduplicated_candidates(spark, data_dir))
