"""Totals over all subtrees of a forest, by parallel tree contraction.

Each round first rakes: leaves hand their totals to their parents and go. Then it
compresses: of a chain of nodes with one child each, some that are not neighbours
step out, and their children take their places. Either way a share of the nodes
goes in each round, so a tree of any shape is gone after a number of rounds that
grows with the logarithm of its size. Expanding the rounds in reverse gives the
nodes that stepped out their totals too.

Nodes send each other messages: a round's rows and messages are grouped by the node
that they are for, which takes one shuffle where joins would take two.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def _each(values: Sequence[str], expression: str) -> str:
    """A list of SQL expressions, one for each value, which stands in it as ``VALUE``."""
    return ", ".join(expression.replace("VALUE", v) for v in values)


def _start(tree: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """The tree before the first round, with the number of children of each node.

    The round's number is a column, so that Spark compiles all rounds' code once.
    """
    own = ", ".join(c for c in tree.columns if c != "node")
    return tree.sparkSession.sql(f"""
        SELECT 0 AS turn, node, own.parent, children, {", ".join(f"{how} AS {v}, 0L AS passed_{v}" for v, how in values.items())}
        FROM (
            SELECT for AS node, any_value(own, true) AS own, sum(child) AS children FROM (
                SELECT stack(2, node, struct({own}), 0L, parent, null, 1L) AS (for, own, child) FROM {{tree}})
            WHERE for IS NOT NULL GROUP BY for)
    """, tree=tree)


def _contract(live: DataFrame, values: Sequence[str]) -> DataFrame:
    """One round: every node with its ``fate``, and the only ``child`` of those that step out.

    A node's ``passed`` values go to its parent besides its own total: they stand
    for nodes between the two that stepped out before. Every node draws a lot, and one
    steps out if its lot beats its parent's and its child's, so no two neighbours do.
    """
    return live.sparkSession.sql(f"""
        WITH sent AS (
            SELECT stack(2,
                node, struct(turn, parent, children, {_each(values, "VALUE, passed_VALUE")}), 0L, null, {_each(values, "0L")},
                parent, null, if(children = 0, 1L, 0L), if(children > 0, struct(node, {_each(values, "passed_VALUE")}), null),
                    {_each(values, "if(children = 0, VALUE + passed_VALUE, 0L)")}) AS (for, own, raked, child, {_each(values, "raked_VALUE")})
            FROM {{live}}),
        met AS (
            SELECT for AS node, any_value(own, true) AS own, sum(raked) AS raked, min(child) AS child, {_each(values, "sum(raked_VALUE) AS raked_VALUE")}
            FROM sent WHERE for IS NOT NULL GROUP BY for)
        SELECT own.turn, node, own.parent, own.children - raked AS children, child,
            {_each(values, "own.passed_VALUE, own.VALUE + raked_VALUE AS VALUE")},
            CASE WHEN own.children = 0 THEN 'raked'
                WHEN own.children - raked = 1 AND xxhash64(own.turn, node) > xxhash64(own.turn, own.parent)
                    AND xxhash64(own.turn, node) > xxhash64(own.turn, child.node) AND own.parent IS NOT NULL THEN 'out'
                ELSE 'stays' END AS fate
        FROM met
    """, live=live)


def _close_up(done: DataFrame, values: Sequence[str]) -> DataFrame:
    """The nodes that stay after a round, each in the place of the one above it that stepped out."""
    return done.sparkSession.sql(f"""
        SELECT own.turn + 1 AS turn, node, coalesce(above.parent, own.parent) AS parent, own.children,
            {_each(values, "own.VALUE, coalesce(above.VALUE, own.passed_VALUE) AS passed_VALUE")}
        FROM (
            SELECT for AS node, any_value(own, true) AS own, any_value(above, true) AS above FROM (
                SELECT if(fate = 'out', child.node, node) AS for,
                    if(fate = 'stays', struct(turn, parent, children, {_each(values, "VALUE, passed_VALUE")}), null) AS own,
                    if(fate = 'out', struct(parent, {_each(values, "passed_VALUE + VALUE + child.passed_VALUE AS VALUE")}), null) AS above
                FROM {{done}} WHERE fate <> 'raked')
            GROUP BY for)
    """, done=done)


def _expand(done: DataFrame, known: DataFrame, values: Sequence[str]) -> DataFrame:
    """The totals of the nodes that went in a round, from the ``known`` ones of those that went later."""
    return done.sparkSession.sql(f"""
        SELECT node, {_each(values, "VALUE")} FROM {{done}} WHERE fate = 'raked'
        UNION ALL
        SELECT above.node, {_each(values, "above.VALUE + below.VALUE")} FROM (
            SELECT any_value(above, true) AS above, any_value(below, true) AS below FROM (
                SELECT child.node AS for, struct(node, {_each(values, "VALUE + child.passed_VALUE AS VALUE")}) AS above, null AS below
                FROM {{done}} WHERE fate = 'out'
                UNION ALL
                SELECT node, null, struct({_each(values, "VALUE")}) FROM {{known}})
            GROUP BY for)
        WHERE above IS NOT NULL
    """, done=done, known=known)


def subtree_totals(tree: DataFrame, sums: Mapping[str, str], folder: str) -> DataFrame:
    """``node`` and, for each name in ``sums``, its sum over the node and all below it.

    ``tree`` has ``node`` and its ``parent`` (null for a root). ``sums`` maps names to
    SQL expressions with whole numbers as values; they may use the number of
    ``children`` and, as ``own.column``, the tree's other columns. Each round is
    written under ``folder``, so a lost executor costs one round at most. An empty
    tree gives no rows.
    """
    spark, live, values, rounds = tree.sparkSession, _start(tree, sums), list(sums), []
    while True:
        path, done = f"{folder}/contracted_{len(rounds)}", _contract(live, values)
        done.write.parquet(path)
        rounds.append(spark.read.schema(done.schema).parquet(path))
        if rounds[-1].where("fate = 'stays'").isEmpty():
            break
        live = _close_up(rounds[-1], values)
    known = rounds[-1].where("fate = 'raked'").select("node", *values)
    known.write.parquet(f"{folder}/expanded/{len(rounds) - 1}")
    # Only what was there after a round can be the child of a node that stepped out in it.
    for turn in range(len(rounds) - 2, -1, -1):
        known = spark.read.schema(known.schema).parquet(f"{folder}/expanded/*")
        _expand(rounds[turn], known, values).write.parquet(f"{folder}/expanded/{turn}")
    return spark.read.schema(known.schema).parquet(f"{folder}/expanded/*")
