"""Profiles of the raw landed data: missing values, party labels and prefecture spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.functions.lookups import is_party_alias, normalize_party
from ballotframe.functions.numbers import strict_integer
from ballotframe.functions.text import MISSING_TOKENS, clean_text, strip
from ballotframe.plans import sqltext as q
from ballotframe.plans.load import candidate_table, district_lines
from ballotframe.sources.schemas import DISTRICT_FIELDS


def _rows() -> Column:
    return F.count(F.lit(1))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and padded values in every raw district field, in one pass over the table."""
    raw = district_lines(spark, data_dir)
    aggs = [_rows().alias("rows")]
    for f in DISTRICT_FIELDS:
        s = strip(f)
        aggs += [
            F.count_if(F.col(f).isNull()).alias(f"{f}__nulls"),
            F.count_if(s == "").alias(f"{f}__blanks"),
            F.count_if(s.isin(*MISSING_TOKENS)).alias(f"{f}__tokens"),
            F.count_if(F.col(f).isNotNull() & (s != F.col(f))).alias(f"{f}__padded"),
        ]
    wide = raw.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f).alias("column_name"), F.col("rows"),
            *[F.col(f"{f}__{m}").alias(m) for m in ("nulls", "blanks", "tokens", "padded")],
        )
        for f in DISTRICT_FIELDS
    ]
    return wide.select(F.inline(F.array(*entries)))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS column_name, count(*) AS rows, count(*) - count({f}) AS nulls, "
    f"count(CASE WHEN {q.strip(f)} = '' THEN 1 END) AS blanks, "
    f"count(CASE WHEN {q.strip(f)} IN ('NA', 'nan', 'None') THEN 1 END) AS tokens, "
    f"count(CASE WHEN {f} IS NOT NULL AND {q.strip(f)} <> {f} THEN 1 END) AS padded FROM district_rows"
    for f in DISTRICT_FIELDS
)


def party_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw party label with its standard name, row count and years."""
    raw = district_lines(spark, data_dir)
    labels = raw.select(clean_text("party").alias("label"), strict_integer("election_year").alias("y"))
    g = labels.groupBy("label").agg(
        _rows().alias("rows"), F.min("y").alias("first_year"), F.max("y").alias("last_year")
    )
    return g.select(
        "label", normalize_party("label").alias("party_normalized"), "rows", "first_year", "last_year",
        is_party_alias("label").alias("is_alias"),
    )


PARTY_LABEL_PROFILE_SQL = f"""
SELECT label, {q.party('label')} AS party_normalized, count(*) AS rows, min(y) AS first_year,
  max(y) AS last_year, coalesce(label IN ({', '.join(q.quote(a) for a in sorted(q.PARTY_ALIASES))}), false) AS is_alias
FROM (SELECT {q.clean('party')} AS label, {q.strict_value('election_year')} AS y FROM district_rows)
GROUP BY label
"""


def prefecture_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefectures spelled more than one way within a year, which splits report rows."""
    t = candidate_table(spark, data_dir).where(F.col("prefecture_code").isNotNull())
    g = t.groupBy("election_year", "prefecture_code").agg(
        F.array_sort(F.collect_set("prefecture")).alias("spellings"),
        (F.count_distinct("prefecture") + F.max(F.col("prefecture").isNull().cast("int"))).alias(
            "spelling_count"
        ),
        _rows().alias("rows"),
    )
    return g.where(F.col("spelling_count") >= 2).select(
        "election_year", "prefecture_code", "spellings", F.col("spelling_count").cast("long"), "rows"
    )


PREFECTURE_SPELLINGS_SQL = q.over_t("""
SELECT * FROM (
  SELECT election_year, prefecture_code, list_sort(list(DISTINCT prefecture) FILTER (WHERE prefecture IS NOT NULL)) AS spellings,
    CAST(count(DISTINCT prefecture) + max(CASE WHEN prefecture IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS spelling_count,
    count(*) AS rows
  FROM t WHERE prefecture_code IS NOT NULL GROUP BY ALL)
WHERE spelling_count >= 2
""")
