"""Candidate-level analyses: careers, party switches, win rates and profiles.

A person is identified by name and reading with all white space removed,
text otherwise compared exactly; different people who share both are one
person. ``identity`` in this package links spelling variants as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotframe.functions.rounding import mean_of_integers, pct
from ballotframe.functions.text import remove_all_whitespace
from ballotframe.plans import sqltext as q
from ballotframe.plans.load import deduplicated_candidates
from ballotframe.sources.schemas import LOGICAL_KEY
from ballotframe.sources.tables import written_once

PERSON = ("name_key", "yomi_key")


def _rows() -> Column:
    return F.count(F.lit(1))


def with_person_keys(b: DataFrame) -> DataFrame:
    """Rows with a name and a reading, keyed by both without white space."""
    return b.where(F.col("name").isNotNull() & F.col("yomi").isNotNull()).withColumns(
        {"name_key": remove_all_whitespace("name"), "yomi_key": remove_all_whitespace("yomi")}
    )


def _different(c: Column | str) -> Column:
    """Aggregate: the number of distinct values, for years, parties and districts, of which a person has few.

    Several ``count_distinct`` in one aggregation would copy every row for each of them.
    """
    return F.size(F.collect_set(c)).cast("long")


def candidate_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's career: elections, first and last year, wins, parties, districts."""
    rows = deduplicated_candidates(spark, data_dir, ["yomi", "win_smd", "win_pr"])
    b = with_person_keys(written_once(rows.select(*LOGICAL_KEY, "yomi", "win_smd", "win_pr"), "candidate_careers"))
    return b.groupBy(*PERSON).agg(
        _different("election_year").alias("elections"),
        F.min("election_year").alias("first_year"),
        F.max("election_year").alias("last_year"),
        _different(F.when(F.col("win_smd"), F.col("election_year"))).alias("smd_wins"),
        _different(F.when(F.col("win_pr"), F.col("election_year"))).alias("pr_wins"),
        _different("party_normalized").alias("parties"),
        _different("district_code").alias("districts"),
    )


def _sql_keys(expr: str) -> str:
    return f"translate({expr}, {q.WS}, '')"


CANDIDATE_CAREERS_SQL = q.over_b(f"""
SELECT {_sql_keys('name')} AS name_key, {_sql_keys('yomi')} AS yomi_key,
  count(DISTINCT election_year) AS elections, min(election_year) AS first_year, max(election_year) AS last_year,
  count(DISTINCT CASE WHEN win_smd THEN election_year END) AS smd_wins,
  count(DISTINCT CASE WHEN win_pr THEN election_year END) AS pr_wins,
  count(DISTINCT party_normalized) AS parties, count(DISTINCT district_code) AS districts
FROM b WHERE name IS NOT NULL AND yomi IS NOT NULL GROUP BY ALL
""")


def party_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates who stood for a different party at their next election."""
    b = with_person_keys(deduplicated_candidates(spark, data_dir, ["yomi"])).where(
        F.col("election_year").isNotNull() & F.col("party_normalized").isNotNull()
    )
    stood = b.select(*PERSON, "election_year", "party_normalized").distinct()
    years = stood.select(*PERSON, "election_year").distinct()
    nxt = years.withColumn(
        "later_year",
        F.lead("election_year").over(Window.partitionBy(*PERSON).orderBy("election_year")),
    ).where(F.col("later_year").isNotNull())
    a = stood.withColumnRenamed("party_normalized", "earlier_party")
    z = stood.withColumnsRenamed({"election_year": "later_year", "party_normalized": "later_party"})
    pairs = nxt.join(a, [*PERSON, "election_year"]).join(z, [*PERSON, "later_year"])
    return pairs.where(F.col("earlier_party") != F.col("later_party")).select(
        *PERSON, F.col("election_year").alias("earlier_year"), "later_year", "earlier_party", "later_party"
    )


PARTY_SWITCHERS_SQL = q.over_b(f"""
, s AS (SELECT DISTINCT {_sql_keys('name')} AS nk, {_sql_keys('yomi')} AS yk, election_year AS y,
          party_normalized AS p FROM b
        WHERE name IS NOT NULL AND yomi IS NOT NULL AND election_year IS NOT NULL AND party_normalized IS NOT NULL),
yy AS (SELECT nk, yk, y, lead(y) OVER (PARTITION BY nk, yk ORDER BY y) AS y2 FROM (SELECT DISTINCT nk, yk, y FROM s))
SELECT DISTINCT yy.nk AS name_key, yy.yk AS yomi_key, yy.y AS earlier_year, yy.y2 AS later_year,
  a.p AS earlier_party, z.p AS later_party
FROM yy JOIN s a ON a.nk = yy.nk AND a.yk = yy.yk AND a.y = yy.y
JOIN s z ON z.nk = yy.nk AND z.yk = yy.yk AND z.y = yy.y2
WHERE a.p <> z.p
""")


def winner_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age distribution of elected candidates per year, in ten-year bands."""
    b = deduplicated_candidates(spark, data_dir)
    winners = b.where((F.col("win_smd") | F.col("win_pr")) & F.col("age").isNotNull())
    bands = winners.groupBy("election_year", (F.floor(F.col("age") / 10) * 10).cast("long").alias("age_band")).agg(
        _rows().alias("winners"), mean_of_integers(F.col("age"), 1).alias("avg_age")
    )
    year_total = F.sum("winners").over(Window.partitionBy("election_year"))
    return bands.select(
        "election_year", "age_band", "winners", pct(F.col("winners"), year_total).alias("share_pct"), "avg_age"
    )


WINNER_AGE_PROFILE_SQL = q.over_b(f"""
SELECT election_year, age_band, winners, {q.pct('winners', 'sum(winners) OVER (PARTITION BY election_year)')} AS share_pct,
  avg_age FROM (
  SELECT election_year, CAST(floor(age / 10) * 10 AS BIGINT) AS age_band, count(*) AS winners,
    {q.mean_int('age', 1)} AS avg_age
  FROM b WHERE (win_smd OR win_pr) AND age IS NOT NULL GROUP BY ALL)
""")


def status_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rates of newcomers, incumbents and former members per year."""
    b = deduplicated_candidates(spark, data_dir)
    g = b.groupBy("election_year", "status").agg(
        _rows().alias("candidates"),
        F.count_if(F.col("win_smd")).alias("smd_winners"),
        F.count_if(F.col("win_pr")).alias("pr_winners"),
        F.count_if(F.col("win_smd") | F.col("win_pr")).alias("_won"),
    )
    return g.select(
        "election_year", "status", "candidates", "smd_winners", "pr_winners",
        pct(F.col("smd_winners"), F.col("candidates")).alias("smd_win_rate"),
        pct(F.col("_won"), F.col("candidates")).alias("win_rate"),
    )


STATUS_WIN_RATES_SQL = q.over_b(f"""
SELECT election_year, status, count(*) AS candidates, count(CASE WHEN win_smd THEN 1 END) AS smd_winners,
  count(CASE WHEN win_pr THEN 1 END) AS pr_winners,
  {q.pct('count(CASE WHEN win_smd THEN 1 END)', 'count(*)')} AS smd_win_rate,
  {q.pct('count(CASE WHEN win_smd OR win_pr THEN 1 END)', 'count(*)')} AS win_rate
FROM b GROUP BY ALL
""")


def smd_vs_pr_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party and year, district seats against seats regained through the PR list."""
    b = deduplicated_candidates(spark, data_dir)
    revived = F.col("win_pr") & ~F.coalesce(F.col("win_smd"), F.lit(False))
    g = b.groupBy("election_year", "party_normalized").agg(
        F.count_if(F.col("win_smd")).alias("smd_winners"), F.count_if(revived).alias("pr_revivals")
    ).where(F.col("smd_winners") + F.col("pr_revivals") > 0)
    return g.select(
        "*", pct(F.col("pr_revivals"), F.col("smd_winners") + F.col("pr_revivals")).alias("revival_share_pct")
    )


SMD_VS_PR_WINS_SQL = q.over_b(f"""
SELECT *, {q.pct('pr_revivals', 'smd_winners + pr_revivals')} AS revival_share_pct FROM (
  SELECT election_year, party_normalized, count(CASE WHEN win_smd THEN 1 END) AS smd_winners,
    count(CASE WHEN win_pr AND NOT coalesce(win_smd, false) THEN 1 END) AS pr_revivals
  FROM b GROUP BY ALL) WHERE smd_winners + pr_revivals > 0
""")


def vote_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of candidate votes per party and year (each a vote count of the group)."""
    b = deduplicated_candidates(spark, data_dir).where(F.col("votes").isNotNull())
    g = b.groupBy("election_year", "party_normalized").agg(
        _rows().alias("n"),
        F.percentile_approx("votes", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return g.select(
        "election_year", "party_normalized", "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
    )


def distinct_candidates_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct candidate names per party and year."""
    b = deduplicated_candidates(spark, data_dir).where(F.col("name").isNotNull())
    return b.groupBy("election_year", "party_normalized").agg(
        _rows().alias("rows"),
        F.approx_count_distinct(remove_all_whitespace("name"), rsd).alias("approx_names"),
    )
