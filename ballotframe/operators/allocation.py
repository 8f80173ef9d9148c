"""Highest-averages seat allocation as a DataFrame operation.

Each party's votes are divided by 1, 2, ... up to the seats of its district;
the largest quotients win the seats. The quotient rows of one district are
bounded by parties x seats, so ranking them in one window is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def highest_averages(
    df: DataFrame,
    district: Sequence[str],
    party: str,
    votes: str,
    seats: str,
    out: str = "allocated_seats",
) -> DataFrame:
    """Allocate ``seats`` (a per-district column) among parties by the highest-averages rule.

    Ties go to the party with more votes, then to the smaller party name by
    code point. Parties with NULL votes get no seat. Returns ``df`` with the
    allocated seat count in ``out``.
    """
    district = list(district)
    quotients = df.where(F.col(votes).isNotNull() & (F.col(seats) > 0)).select(
        *district, party, votes,
        F.explode(F.sequence(F.lit(1), F.col(seats).cast("int"))).alias("_divisor"),
        F.col(seats).alias("_seats"),
    )
    exact = F.col(votes).cast("decimal(20,0)") / F.col("_divisor").cast("decimal(20,0)")
    rank = F.row_number().over(
        Window.partitionBy(*district).orderBy(
            exact.desc(), F.col(votes).desc(), F.col(party).asc_nulls_last()
        )
    )
    won = (
        quotients.withColumn("_rank", rank)
        .where(F.col("_rank") <= F.col("_seats"))
        .groupBy(*district, party)
        .agg(F.count(F.lit(1)).alias(out))
    )
    keys = [*district, party]
    won = won.select(*[F.col(k).alias(f"_w_{k}") for k in keys], out)
    cond = [F.col(f"d.{k}").eqNullSafe(F.col(f"_w_{k}")) for k in keys]
    joined = df.alias("d").join(won, cond, "left")
    return joined.select(
        *[F.col(f"d.{c}").alias(c) for c in df.columns], F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out)
    )
