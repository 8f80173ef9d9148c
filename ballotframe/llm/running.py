"""Running totals within groups of any size.

A window puts a whole group into one task. Here the rows are first cut into slices
of about equal size, in order, so that a large group lies in several of them. Each
slice adds up its own rows and then what the slices before it hold of the group
that it goes on with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How the totals of two successive parts of a group combine, by the aggregate that makes them.
COMBINE = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}
NOTHING = 0


def slices_in_order(rows: DataFrame, group: str, order: Sequence[str], folder: str) -> DataFrame:
    """``rows`` sorted into numbered slices by ``group`` and ``order``: adds the column ``slice``.

    The slices are written to ``folder``, so that they stay the same when a task
    is repeated. Rows that are equal in all named columns lie in one slice.
    """
    ranged = rows.repartitionByRange(group, *order).withColumn("slice", F.spark_partition_id())
    ranged.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def running(sliced: DataFrame, group: str, order: Sequence[str], totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add running totals in the order of the slices: ``totals`` maps each name to its aggregate and its values.

    A group reaches over a slice's end at most once, so there are fewer totals to
    carry over than slices; they alone are broadcast.
    """
    line = Window.partitionBy(group, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = sliced.groupBy(group, "slice").agg(*[getattr(F, how)(value).alias(name) for name, (how, value) in totals.items()])
    carried = parts.select(
        F.col(group).alias("carried_group"), F.col("slice").alias("carried_slice"), F.count("*").over(before).alias("earlier"),
        *[getattr(F, how)(name).over(before).alias(f"carried_{name}") for name, (how, _) in totals.items()],
    ).where("earlier > 0").drop("earlier")
    own = sliced.withColumns({name: getattr(F, how)(value).over(line) for name, (how, value) in totals.items()})
    joined = own.join(F.broadcast(carried), (F.col(group) == F.col("carried_group")) & (F.col("slice") == F.col("carried_slice")), "left")
    whole = {name: COMBINE[how](F.coalesce(f"carried_{name}", F.lit(NOTHING)), F.col(name)) for name, (how, _) in totals.items()}
    return joined.withColumns(whole).drop(*carried.columns)
