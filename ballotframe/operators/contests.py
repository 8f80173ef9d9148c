"""Contest-level operators: per-contest aggregates and the top two rows of a contest.

A contest is one district in one election year. Aggregates are computed per
contest and joined back, rather than with unbounded windows, so that a very
large group is reduced map-side before any row is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEST = ("election_year", "district_code")


def contest_aggregate(df: DataFrame, stats: dict[str, Column], keys: Sequence[str] = CONTEST) -> DataFrame:
    """Aggregates per contest, leaving out rows whose last key (the district code) is NULL.

    The NULL codes are grouped like any other and their group is dropped by a
    flag aggregated alongside, rather than by a row filter: Catalyst would push
    a row filter on a derived key below the dedup aggregate and derive the code
    twice, once for the filter and once for the row.
    """
    keys = list(keys)
    return (
        df.groupBy(*keys)
        .agg(F.max(F.col(keys[-1]).isNotNull()).alias("_has_code"), *[e.alias(n) for n, e in stats.items()])
        .where(F.col("_has_code"))
        .drop("_has_code")
    )


def with_contest_stats(df: DataFrame, stats: dict[str, Column], keys: Sequence[str] = CONTEST) -> DataFrame:
    """Attach per-contest aggregates to every row; rows without a code get NULLs.

    A NULL year is a year like any other. Rows without a code belong to no
    contest; each joins under a key of its own, so they don't meet in one task.
    """
    *years, code = keys
    totals = contest_aggregate(df, stats, keys).withColumnsRenamed({k: f"_{k}" for k in keys})
    matched = F.coalesce(F.col(code), F.concat(F.lit("none "), F.xxhash64(*df.columns).cast("string"))) == F.col(f"_{code}")
    for year in years:
        matched = matched & F.col(year).eqNullSafe(F.col(f"_{year}"))
    return df.join(totals, matched, "left").drop(*[f"_{k}" for k in keys])


def top_two(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Rows ranked 1 and 2 within each partition, with their rank in ``place``.

    Spark plans the rank filter as a window group limit, which keeps at most
    two rows per partition key in each map task before the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("place", F.row_number().over(w)).where(F.col("place") <= 2)
