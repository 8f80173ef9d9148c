"""Looking labels up in a table that users keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_labels(rows: DataFrame, column: str, table: DataFrame, label: str, name: str, out: str) -> DataFrame:
    """Add ``out``: the ``name`` that ``table`` has for the label in ``column``, or the label itself if it has none.

    Labels match exactly. Repeated rows of the table count once and those with a NULL
    are ignored. A table that gives a label two names is refused.
    """
    pairs = table.select(F.col(label).alias("_label"), F.col(name).alias("_name")).dropna().distinct()
    unclear = [r["_label"] for r in pairs.groupBy("_label").count().where("count > 1").orderBy("_label").limit(5).collect()]
    if unclear:
        raise ValueError(f"labels with more than one name: {', '.join(unclear)}")
    found = rows.join(pairs, F.col(column) == F.col("_label"), "left")
    return found.withColumn(out, F.coalesce("_name", column)).drop("_label", "_name")
