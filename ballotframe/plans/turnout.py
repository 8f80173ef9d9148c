"""Turnout and party results by the kind of district, from the voter register and the current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.functions.lookups import district_code, prefecture_code
from ballotframe.functions.numbers import strict_integer, truncated_count
from ballotframe.functions.rounding import pct
from ballotframe.functions.text import clean_text
from ballotframe.operators.contests import CONTEST
from ballotframe.plans import sqltext as q
from ballotframe.plans.current import current_candidates
from ballotframe.sources.tables import read_table


def register_entries(electorate: DataFrame) -> DataFrame:
    """``area_class`` and ``registered`` voters per contest, from the entry published last, even if it has no values."""
    typed = electorate.select(
        strict_integer("election_year").alias("election_year"),
        district_code(prefecture_code(clean_text("prefecture")), clean_text("district")).alias("district_code"),
        F.struct("register_no", clean_text("area_class").alias("area_class"), truncated_count("registered").alias("registered")).alias("entry"),
    )
    last = typed.dropna(subset=list(CONTEST)).groupBy(*CONTEST).agg(F.max("entry").alias("entry"))
    return last.select(*CONTEST, "entry.area_class", "entry.registered")


def turnout_of(current: DataFrame, electorate: DataFrame) -> DataFrame:
    """Votes and turnout of every contest that either input has."""
    votes = current.groupBy(*CONTEST).agg(F.sum("votes").alias("votes")).dropna(subset=list(CONTEST))
    joined = register_entries(electorate).join(votes, list(CONTEST), "full")
    turnout = F.when(F.col("registered") > 0, pct(F.col("votes"), F.col("registered")))
    return joined.select(*CONTEST, "area_class", "registered", "votes", turnout.alias("turnout_pct"))


def turnout_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes for candidates as a percentage of the registered voters, per district and election year."""
    return turnout_of(current_candidates(spark, data_dir, ["votes"]), read_table(spark, data_dir, "electorate"))


def urban_rural_votes_of(current: DataFrame, electorate: DataFrame) -> DataFrame:
    """Candidates, winners, votes and vote share per year, kind of district and party; NULL is a group in each.

    Candidates are summed up by contest before they meet the register, so a large
    group of rows without a district does not meet in one task.
    """
    party = current.groupBy(*CONTEST, "party_normalized").agg(
        F.count("*").alias("candidates"), F.count_if("win_smd").alias("winners"), F.sum("votes").alias("votes")
    )
    placed = party.join(register_entries(electorate).drop("registered"), list(CONTEST), "left")
    by_party = placed.groupBy("election_year", "area_class", "party_normalized").agg(
        *[F.sum(c).alias(c) for c in ("candidates", "winners", "votes")]
    )
    totals = by_party.groupBy(F.col("election_year").alias("year"), F.col("area_class").alias("area")).agg(F.sum("votes").alias("total"))
    same = F.col("election_year").eqNullSafe(F.col("year")) & F.col("area_class").eqNullSafe(F.col("area"))
    return by_party.join(totals, same).drop("year", "area").withColumn("vote_share_pct", pct(F.col("votes"), F.col("total"))).drop("total")


def urban_rural_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How parties do in urban, suburban and rural districts, per election year."""
    return urban_rural_votes_of(current_candidates(spark, data_dir, ["win_smd", "votes"]), read_table(spark, data_dir, "electorate"))


_REGISTER = f"""
, e AS (SELECT election_year, district_code, arg_max(struct_pack(a := area_class, r := registered), register_no) AS last FROM (
  SELECT register_no, {q.strict_value('election_year')} AS election_year, {q.clean('area_class')} AS area_class, {q.count_value('registered')} AS registered,
    {q.dist_code(q.pref_code(q.clean('prefecture')), q.clean('district'))} AS district_code FROM electorate)
  WHERE election_year IS NOT NULL AND district_code IS NOT NULL GROUP BY ALL)"""

TURNOUT_BY_DISTRICT_SQL = q.over_c(f"""{_REGISTER},
v AS (SELECT election_year, district_code, CAST(sum(votes) AS BIGINT) AS votes FROM c
  WHERE election_year IS NOT NULL AND district_code IS NOT NULL GROUP BY ALL)
SELECT election_year, district_code, last.a AS area_class, last.r AS registered, votes,
  CASE WHEN last.r > 0 THEN {q.pct('votes', 'last.r')} END AS turnout_pct
FROM e FULL JOIN v USING (election_year, district_code)
""")

URBAN_RURAL_VOTES_SQL = q.over_c(f"""{_REGISTER},
g AS (SELECT c.election_year, last.a AS area_class, party_normalized, count(*) AS candidates, count(CASE WHEN win_smd THEN 1 END) AS winners,
  CAST(sum(votes) AS BIGINT) AS votes
  FROM c LEFT JOIN e ON c.election_year = e.election_year AND c.district_code = e.district_code GROUP BY ALL),
s AS (SELECT *, CAST(sum(votes) OVER (PARTITION BY election_year, area_class) AS BIGINT) AS total FROM g)
SELECT * EXCLUDE (total), {q.pct('votes', 'total')} AS vote_share_pct FROM s
""")
