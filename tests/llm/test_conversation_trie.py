"""The trie of shared beginnings against a plain one. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ballotframe.llm.conversation_trie import prefix_trie
from ballotframe.llm.running import running, slices_in_order
from ballotframe.llm.tree_totals import subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_trie(turns, ids):
    """The trie as tuples, from nodes that are the beginnings themselves."""
    said = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(ids):
        own = tuple(t[2:] for t in sorted(said[conv]))
        ends[own].append(conv)
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv)
            if depth:
                children[own[: depth - 1]].add(own[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n in members
    )


def rows_of(trie):
    return sorted(tuple(-1 if x is None else x for x in r) for r in trie.collect())


def test_trie_matches_a_plain_one(spark):
    random = np.random.default_rng(5)
    turns = [(c, t, "user", f"{random.integers(3)} é", 0) for c in range(60) for t in range(random.integers(1, 7))]
    turns += [(100, t, "user", "again and again", 0) for t in range(90)]  # one long chain
    turns += [(101, None, None, None, 0), (101, None, "user", "b", 0), (101, 0, "user", "a", 0), (101, 0, "user", "a", 0), (None, 0, "user", "x", 0)]
    turns += [(c, 0, "user", "0 é", 0) for c in range(5000, 14000, 3)]  # very many that are alike
    ids = {t[0] for t in turns if t[0] is not None} | {-3}
    found = prefix_trie(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(c,) for c in [*ids, 7, None]], "conv_id long"))
    assert rows_of(found) == plain_trie(turns, ids)


def test_no_conversations_give_no_rows(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_subtree_totals_of_random_trees(spark, tmp_path):
    random = np.random.default_rng(6)
    # Chains, stars and everything between them, as a forest of two trees.
    parent = [None, None, *[int(random.integers(max(0, i - 3), i)) if i % 100 < 70 else 1 for i in range(2, 400)]]
    total = list(range(400))
    for node in range(399, 1, -1):
        total[parent[node]] += total[node]
    tree = spark.createDataFrame([(i, p, i) for i, p in enumerate(parent)], "node long, parent long, size long")
    assert sorted(map(tuple, subtree_totals(tree, {"size": "own.size"}, str(tmp_path)).collect())) == list(enumerate(total))


def test_running_totals_go_on_over_slices(spark, tmp_path):
    rows = spark.range(2000).select((F.col("id") < 1500).cast("int").alias("g"), "id", (F.col("id") * 7 % 11).alias("x"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sliced = slices_in_order(rows, "g", ["id"], str(tmp_path / "slices"))
        assert sliced.where("g = 1").select("slice").distinct().count() > 2
        found = running(sliced, "g", ["id"], {"total": ("sum", F.col("x")), "mixed": ("bit_xor", F.col("x"))}).orderBy("id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    total, mixed = 0, 0
    for r in found:
        total, mixed = (0, 0) if r.id == 1500 else (total, mixed)
        total, mixed = total + r.x, mixed ^ r.x
        assert (r.total, r.mixed) == (total, mixed)
