"""Choosing one row per key and finding repeated keys.

Both are aggregations with a map-side partial step, so a key that holds a large
share of all rows is reduced inside each map task before the shuffle. Keeping a
whole row makes Spark sort by the key before and after the shuffle, so pass only
the columns that are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nulls_first(c: Column) -> list[Column]:
    return [c.isNotNull(), c]


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    ordering: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per group: the ``payload`` of the row whose ``ordering`` is smallest.

    ``ordering`` holds sortable expressions compared left to right; to sort a
    column descending, pass its negation, and put an ``isNull``/``isNotNull``
    test before a column to place its NULLs. Hot groups are reduced map-side.
    """
    parts = [o.alias(f"_o{i}") for i, o in enumerate(ordering)]
    first = F.min(F.struct(*parts, *[F.col(c) for c in payload])).alias("_first")
    return df.groupBy(*keys).agg(first).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in payload]
    )


def keep_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    nulls_first: bool = True,
) -> DataFrame:
    """One row per distinct key (NULL equal to NULL), keeping the row that sorts first.

    Rows are ordered by ``order_by`` ascending, then by all remaining columns,
    so the choice is deterministic. The result keeps ``df``'s column order.
    """
    keys = list(keys)
    columns = df.columns
    rest = [c for c in columns if c not in keys]
    placer = _nulls_first if nulls_first else _nulls_last
    ordering: list[Column] = []
    for i, name in enumerate(order_by):
        for j, part in enumerate(placer(F.col(name))):
            ordering.append(part.alias(f"_o{i}_{j}"))
    first = F.min(F.struct(*ordering, *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*keys).agg(first).select(
        *[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in columns]
    )


def repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str = "duplicate_count") -> DataFrame:
    """Keys (NULL equal to NULL) that occur more than once, with their row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
