"""The standard reports and views over the candidate table.

Reports read B, the loaded table with one row per logical key, unless they
are post-load checks, which read T as loaded. Each report is a function of a
DataFrame (``*_of``) plus a registered query of ``(spark, data_dir)``.
Percentages and means are rounded half away from zero, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.functions.rounding import mean_of_integers, mean_of_shares, pct, round_ratio
from ballotframe.operators.contests import top_two
from ballotframe.operators.dedup import first_per_group
from ballotframe.plans import sqltext as q
from ballotframe.plans.load import candidate_table, deduplicated_candidates

YEAR_PARTY = ("election_year", "party_normalized")
PREFECTURE_PARTY = ("election_year", "prefecture", "prefecture_code", "party_normalized")


def _rows() -> Column:
    return F.count(F.lit(1))


# ---- party performance --------------------------------------------------


def party_votes_by_year_of(b: DataFrame) -> DataFrame:
    g = b.groupBy(*YEAR_PARTY).agg(
        _rows().alias("total_candidates"),
        F.count_if(F.col("win_smd")).alias("smd_winners"),
        F.count_if(F.col("win_pr")).alias("pr_winners"),
        F.sum("votes").alias("total_votes"),
        mean_of_shares(F.col("vshare"), 2).alias("avg_vote_share"),
        mean_of_integers(F.col("age"), 1).alias("avg_age"),
    )
    return g.select(
        *YEAR_PARTY, "total_candidates", "smd_winners", "pr_winners",
        (F.col("smd_winners") + F.col("pr_winners")).alias("total_winners"),
        "total_votes", "avg_vote_share", "avg_age",
        pct(F.col("smd_winners"), F.col("total_candidates")).alias("smd_win_rate"),
        round_ratio(F.col("total_votes"), F.col("total_candidates"), 0).alias("votes_per_candidate"),
    ).orderBy(F.desc("election_year"), F.desc("total_votes"))


def party_votes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party and year: candidates, winners, votes, average share and age, win rate."""
    return party_votes_by_year_of(deduplicated_candidates(spark, data_dir, ["win_smd", "win_pr", "vshare", "age"]))


PARTY_VOTES_BY_YEAR_SQL = q.over_b(f"""
SELECT election_year, party_normalized, count(*) AS total_candidates,
  count(CASE WHEN win_smd THEN 1 END) AS smd_winners, count(CASE WHEN win_pr THEN 1 END) AS pr_winners,
  count(CASE WHEN win_smd THEN 1 END) + count(CASE WHEN win_pr THEN 1 END) AS total_winners,
  CAST(sum(votes) AS BIGINT) AS total_votes,
  {q.mean_share('vshare')} AS avg_vote_share,
  {q.mean_int('age', 1)} AS avg_age,
  {q.pct('count(CASE WHEN win_smd THEN 1 END)', 'count(*)')} AS smd_win_rate,
  {q.round_ratio('sum(votes)', 'count(*)', 0)} AS votes_per_candidate
FROM b GROUP BY election_year, party_normalized
""")


def party_summary_of(b: DataFrame) -> DataFrame:
    g = b.groupBy(*YEAR_PARTY).agg(
        _rows().alias("total_candidates"),
        F.count_if(F.col("win_smd")).alias("smd_winners"),
        F.count_if(F.col("win_pr")).alias("pr_winners"),
        F.count_if(F.col("win_smd") | F.col("win_pr")).alias("total_winners"),
        F.sum("votes").alias("total_votes"),
        mean_of_shares(F.col("vshare"), 2).alias("avg_vote_share"),
        mean_of_integers(F.col("age"), 1).alias("avg_candidate_age"),
        mean_of_integers(F.col("previous"), 1).alias("avg_previous_wins"),
        F.count_if(F.col("duplicate")).alias("_dual"),
    )
    return g.select(
        *YEAR_PARTY, "total_candidates", "smd_winners", "pr_winners", "total_winners",
        "total_votes", "avg_vote_share", "avg_candidate_age", "avg_previous_wins",
        pct(F.col("_dual"), F.col("total_candidates")).alias("duplicate_rate"),
        pct(F.col("smd_winners"), F.col("total_candidates")).alias("smd_win_rate"),
    )


def party_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """View of party performance and candidate profile per year, saved as ``party_summary``."""
    view = party_summary_of(deduplicated_candidates(spark, data_dir, ["win_smd", "win_pr", "vshare", "age", "previous", "duplicate"]))
    view.createOrReplaceTempView("party_summary")
    return view


PARTY_SUMMARY_SELECT = f"""
SELECT election_year, party_normalized, count(*) AS total_candidates,
  count(CASE WHEN win_smd THEN 1 END) AS smd_winners, count(CASE WHEN win_pr THEN 1 END) AS pr_winners,
  count(CASE WHEN win_smd OR win_pr THEN 1 END) AS total_winners,
  CAST(sum(votes) AS BIGINT) AS total_votes,
  {q.mean_share('vshare')} AS avg_vote_share,
  {q.mean_int('age', 1)} AS avg_candidate_age,
  {q.mean_int('previous', 1)} AS avg_previous_wins,
  {q.pct('count(CASE WHEN duplicate THEN 1 END)', 'count(*)')} AS duplicate_rate,
  {q.pct('count(CASE WHEN win_smd THEN 1 END)', 'count(*)')} AS smd_win_rate
FROM b GROUP BY election_year, party_normalized
"""
PARTY_SUMMARY_SQL = q.over_b(PARTY_SUMMARY_SELECT)


def party_ranking(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """The party summary of one year, most winners first (the seats bar chart)."""
    view = party_summary(spark, data_dir)
    return view.where(F.col("election_year") == year).orderBy(
        F.desc("total_winners"), F.asc_nulls_first("party_normalized")
    )


PARTY_RANKING_SQL = q.over_b(f"SELECT * FROM ({PARTY_SUMMARY_SELECT}) WHERE election_year = 2024")


def party_vote_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total district votes per party and year (the vote trend line chart)."""
    b = deduplicated_candidates(spark, data_dir, [])
    return (
        b.groupBy(*YEAR_PARTY).agg(F.sum("votes").alias("total_votes"))
        .orderBy(F.asc("election_year"), F.desc("total_votes"))
    )


PARTY_VOTE_TREND_SQL = q.over_b("""
SELECT election_year, party_normalized, CAST(sum(votes) AS BIGINT) AS total_votes
FROM b GROUP BY election_year, party_normalized
""")


def winners_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """District winners and their votes per party and year."""
    b = deduplicated_candidates(spark, data_dir, ["win_smd"])
    return (
        b.where(F.col("win_smd"))
        .groupBy(*YEAR_PARTY)
        .agg(_rows().alias("winners"), F.sum("votes").alias("total_votes"))
        .orderBy(F.desc("election_year"), F.desc("winners"), F.asc("party_normalized"))
    )


WINNERS_BY_PARTY_SQL = q.over_b("""
SELECT election_year, party_normalized, count(*) AS winners, CAST(sum(votes) AS BIGINT) AS total_votes
FROM b WHERE win_smd GROUP BY election_year, party_normalized
""")


# ---- prefectures --------------------------------------------------------


def prefecture_summary_of(b: DataFrame) -> DataFrame:
    return b.groupBy(*PREFECTURE_PARTY).agg(
        _rows().alias("candidates"),
        F.count_if(F.col("win_smd")).alias("winners"),
        F.sum("votes").alias("total_votes"),
        mean_of_shares(F.col("vshare"), 2).alias("avg_vote_share"),
        F.count_distinct("district_code").alias("districts_contested"),
    )


def prefecture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """View of party strength per prefecture and year, saved as ``prefecture_summary``."""
    view = prefecture_summary_of(deduplicated_candidates(spark, data_dir, ["prefecture_code", "win_smd", "vshare"]))
    view.createOrReplaceTempView("prefecture_summary")
    return view


PREFECTURE_SUMMARY_SELECT = f"""
SELECT election_year, prefecture, prefecture_code, party_normalized, count(*) AS candidates,
  count(CASE WHEN win_smd THEN 1 END) AS winners, CAST(sum(votes) AS BIGINT) AS total_votes,
  {q.mean_share('vshare')} AS avg_vote_share,
  count(DISTINCT district_code) AS districts_contested
FROM b GROUP BY election_year, prefecture, prefecture_code, party_normalized
"""
PREFECTURE_SUMMARY_SQL = q.over_b(PREFECTURE_SUMMARY_SELECT)


def prefecture_drilldown(
    spark: SparkSession, data_dir: str, year: int = 2024, code: str = "13"
) -> DataFrame:
    """Prefecture summary rows of one prefecture (by code, every spelling) and year."""
    view = prefecture_summary(spark, data_dir)
    return view.where((F.col("election_year") == year) & (F.col("prefecture_code") == code)).orderBy(
        F.desc("winners"), F.asc_nulls_first("prefecture"), F.asc_nulls_first("party_normalized")
    )


PREFECTURE_DRILLDOWN_SQL = q.over_b(
    f"SELECT * FROM ({PREFECTURE_SUMMARY_SELECT}) WHERE election_year = 2024 AND prefecture_code = '13'"
)


def dominant_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading party and its district winners per prefecture and year (the strength map)."""
    view = prefecture_summary(spark, data_dir)
    ordering = [
        -F.col("winners"),
        F.col("total_votes").isNull(), -F.col("total_votes"),
        F.col("party_normalized").isNotNull(), F.col("party_normalized"),
    ]
    return first_per_group(
        view, ["election_year", "prefecture", "prefecture_code"], ordering,
        ["party_normalized", "winners"],
    )


DOMINANT_PARTY_SQL = q.over_b(f"""
SELECT election_year, prefecture, prefecture_code, party_normalized, winners FROM (
  SELECT *, row_number() OVER (PARTITION BY election_year, prefecture, prefecture_code
    ORDER BY winners DESC, total_votes DESC NULLS LAST, party_normalized ASC NULLS FIRST) AS rn
  FROM ({PREFECTURE_SUMMARY_SELECT})) WHERE rn = 1
""")


def prefecture_analysis_of(b: DataFrame) -> DataFrame:
    parts = b.groupBy(*PREFECTURE_PARTY).agg(
        _rows().alias("candidates"),
        F.count_if(F.col("win_smd")).alias("winners"),
        F.sum("votes").alias("total_votes"),
    )
    totals = b.groupBy("election_year", "prefecture", "prefecture_code").agg(
        F.count_distinct("district_code").alias("total_districts"),
        F.sum("votes").alias("prefecture_votes"),
    ).drop("prefecture")
    joined = parts.join(totals, on=["election_year", "prefecture_code"], how="inner")
    return joined.where(F.col("winners") > 0).select(
        *PREFECTURE_PARTY, "candidates", "winners", "total_votes", "total_districts",
        pct(F.col("winners"), F.col("total_districts")).alias("seat_share_pct"),
        pct(F.col("total_votes"), F.col("prefecture_votes")).alias("vote_share_pct"),
    ).orderBy(F.desc("election_year"), F.asc("prefecture_code"), F.desc("winners"))


def prefecture_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each winning party's share of its prefecture's districts and votes, per year."""
    return prefecture_analysis_of(deduplicated_candidates(spark, data_dir, ["prefecture_code", "win_smd"]))


PREFECTURE_ANALYSIS_SQL = q.over_b(f"""
, parts AS (
  SELECT election_year, prefecture, prefecture_code, party_normalized, count(*) AS candidates,
    count(CASE WHEN win_smd THEN 1 END) AS winners, sum(votes) AS total_votes
  FROM b GROUP BY ALL),
totals AS (
  SELECT election_year, prefecture, prefecture_code, count(DISTINCT district_code) AS total_districts,
    sum(votes) AS pv FROM b GROUP BY ALL)
SELECT p.election_year, p.prefecture, p.prefecture_code, p.party_normalized, p.candidates, p.winners,
  CAST(p.total_votes AS BIGINT) AS total_votes, t.total_districts,
  {q.pct('p.winners', 't.total_districts')} AS seat_share_pct,
  {q.pct('p.total_votes', 't.pv')} AS vote_share_pct
FROM parts p JOIN totals t ON p.election_year = t.election_year AND p.prefecture_code = t.prefecture_code
WHERE p.winners > 0
""")


# ---- comparison between two elections -----------------------------------


def election_comparison_of(b: DataFrame, earlier: int = 2021, later: int = 2024) -> DataFrame:
    def side(year: int, suffix: str) -> DataFrame:
        return (
            b.where(F.col("election_year") == year)
            .groupBy("party_normalized")
            .agg(
                _rows().alias(f"candidates_{suffix}"),
                F.count_if(F.col("win_smd")).alias(f"winners_{suffix}"),
                F.sum("votes").alias(f"votes_{suffix}"),
            )
        )

    e, l_ = str(earlier), str(later)
    a = side(earlier, e).alias("a")
    z = side(later, l_).alias("z")
    joined = a.join(z, F.col("a.party_normalized") == F.col("z.party_normalized"), "full")
    zero = F.lit(0).cast("long")
    cols = {
        name: F.coalesce(F.col(name), zero)
        for name in (f"candidates_{e}", f"winners_{e}", f"votes_{e}",
                     f"candidates_{l_}", f"winners_{l_}", f"votes_{l_}")
    }
    out = joined.select(
        F.coalesce(F.col("a.party_normalized"), F.col("z.party_normalized")).alias("party_normalized"),
        *[c.alias(n) for n, c in cols.items()],
    )
    seat_change = F.col(f"winners_{l_}") - F.col(f"winners_{e}")
    vote_change = F.col(f"votes_{l_}") - F.col(f"votes_{e}")
    return out.select(
        "*",
        seat_change.alias("seat_change"),
        vote_change.alias("vote_change"),
        pct(seat_change, F.col(f"winners_{e}")).alias("seat_change_pct"),
        pct(vote_change, F.col(f"votes_{e}")).alias("vote_change_pct"),
    ).orderBy(F.desc(f"winners_{l_}"))


def election_comparison(spark: SparkSession, data_dir: str, earlier: int = 2021, later: int = 2024) -> DataFrame:
    """Seat and vote change per party between two elections, with percentage changes."""
    return election_comparison_of(deduplicated_candidates(spark, data_dir, ["win_smd"]), earlier, later)


ELECTION_COMPARISON_SQL = q.over_b(f"""
, e AS (SELECT party_normalized, count(*) AS c, count(CASE WHEN win_smd THEN 1 END) AS w, sum(votes) AS v
        FROM b WHERE election_year = 2021 GROUP BY party_normalized),
l AS (SELECT party_normalized, count(*) AS c, count(CASE WHEN win_smd THEN 1 END) AS w, sum(votes) AS v
      FROM b WHERE election_year = 2024 GROUP BY party_normalized),
j AS (SELECT coalesce(e.party_normalized, l.party_normalized) AS party_normalized,
        coalesce(e.c, 0) AS c1, coalesce(e.w, 0) AS w1, CAST(coalesce(e.v, 0) AS BIGINT) AS v1,
        coalesce(l.c, 0) AS c2, coalesce(l.w, 0) AS w2, CAST(coalesce(l.v, 0) AS BIGINT) AS v2
      FROM e FULL OUTER JOIN l ON e.party_normalized = l.party_normalized)
SELECT party_normalized, c1 AS candidates_2021, w1 AS winners_2021, v1 AS votes_2021,
  c2 AS candidates_2024, w2 AS winners_2024, v2 AS votes_2024,
  w2 - w1 AS seat_change, v2 - v1 AS vote_change,
  {q.pct('w2 - w1', 'w1')} AS seat_change_pct, {q.pct('v2 - v1', 'v1')} AS vote_change_pct
FROM j
""")


# ---- closest races ------------------------------------------------------

RACE_GROUP = ("election_year", "prefecture", "district", "district_code")


def contest_top_two_of(b: DataFrame) -> DataFrame:
    """Leader and runner-up per contest, before any order or limit.

    Ranks by votes (NULL last), then name (NULL first); further ties by party,
    prefecture and district so that the result is fixed.
    """
    order = [
        F.desc_nulls_last("votes"), F.asc_nulls_first("name"),
        F.asc_nulls_first("party_normalized"), F.asc_nulls_first("prefecture"),
        F.asc_nulls_first("district"),
    ]
    ranked = top_two(
        b.select(*RACE_GROUP, "name", "party_normalized", "votes"),
        ["election_year", "district_code"], order,
    )

    def at(place: int, c: str) -> Column:
        return F.max(F.when(F.col("place") == place, F.col(c)))

    g = ranked.groupBy(*RACE_GROUP).agg(
        at(1, "name").alias("first_place_name"),
        at(1, "party_normalized").alias("first_place_party"),
        at(1, "votes").alias("first_place_votes"),
        at(2, "name").alias("second_place_name"),
        at(2, "party_normalized").alias("second_place_party"),
        at(2, "votes").alias("second_place_votes"),
    )
    g = g.where(
        F.col("second_place_votes").isNotNull()
        & (F.col("first_place_name") != F.col("second_place_name"))
    )
    margin = F.col("first_place_votes") - F.col("second_place_votes")
    return g.select(
        "*",
        margin.alias("vote_margin"),
        round_ratio(
            margin.cast("decimal(38,0)") * F.lit(100).cast("decimal(38,0)"),
            F.col("first_place_votes") + F.col("second_place_votes"), 2,
        ).alias("margin_pct"),
    )


def swing_districts(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """The closest district races: leader, runner-up and the margin in votes and percent."""
    races = contest_top_two_of(deduplicated_candidates(spark, data_dir, ["district"]))
    return races.orderBy(
        F.desc("election_year"), F.asc("vote_margin"), F.asc("district_code"),
        F.asc("prefecture"), F.asc("district"),
    ).limit(limit)


CONTEST_TOP_TWO_SELECT = f"""
SELECT election_year, prefecture, district, district_code,
  first_place_name, first_place_party, first_place_votes,
  second_place_name, second_place_party, second_place_votes,
  first_place_votes - second_place_votes AS vote_margin,
  {q.pct('first_place_votes - second_place_votes', 'first_place_votes + second_place_votes')} AS margin_pct
FROM (
  SELECT election_year, prefecture, district, district_code,
    max(CASE WHEN rk = 1 THEN name END) AS first_place_name,
    max(CASE WHEN rk = 1 THEN party_normalized END) AS first_place_party,
    max(CASE WHEN rk = 1 THEN votes END) AS first_place_votes,
    max(CASE WHEN rk = 2 THEN name END) AS second_place_name,
    max(CASE WHEN rk = 2 THEN party_normalized END) AS second_place_party,
    max(CASE WHEN rk = 2 THEN votes END) AS second_place_votes
  FROM (SELECT *, row_number() OVER (PARTITION BY election_year, district_code
          ORDER BY votes DESC NULLS LAST, name ASC NULLS FIRST, party_normalized ASC NULLS FIRST,
                   prefecture ASC NULLS FIRST, district ASC NULLS FIRST) AS rk FROM b)
  WHERE rk <= 2
  GROUP BY election_year, prefecture, district, district_code)
WHERE second_place_votes IS NOT NULL AND first_place_name <> second_place_name
"""

SWING_DISTRICTS_SQL = q.over_b(f"""
SELECT * FROM ({CONTEST_TOP_TWO_SELECT})
ORDER BY election_year DESC, vote_margin ASC, district_code ASC NULLS FIRST,
  prefecture ASC NULLS FIRST, district ASC NULLS FIRST
LIMIT 50
""")


# ---- post-load checks over T --------------------------------------------


def check_code_coverage(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Row counts per prefecture and district code, to confirm the codes are filled in."""
    t = candidate_table(spark, data_dir)
    keys = ["prefecture", "prefecture_code", "district_code"]
    return (
        t.where(F.col("prefecture_code").isNotNull())
        .groupBy(*keys).agg(_rows().alias("count"))
        .orderBy(*[F.asc_nulls_first(k) for k in keys])
        .limit(limit)
    )


CHECK_CODE_COVERAGE_SQL = q.over_t("""
SELECT prefecture, prefecture_code, district_code, count(*) AS count FROM t
WHERE prefecture_code IS NOT NULL GROUP BY ALL
ORDER BY prefecture ASC NULLS FIRST, prefecture_code ASC NULLS FIRST, district_code ASC NULLS FIRST
LIMIT 10
""")


def candidates_by_party(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The largest candidate counts per party and year, as loaded."""
    t = candidate_table(spark, data_dir)
    return (
        t.groupBy(*YEAR_PARTY).agg(_rows().alias("count"))
        .orderBy(F.desc_nulls_last("election_year"), F.desc("count"), F.asc_nulls_first("party_normalized"))
        .limit(limit)
    )


CANDIDATES_BY_PARTY_SQL = q.over_t("""
SELECT election_year, party_normalized, count(*) AS count FROM t GROUP BY ALL
ORDER BY election_year DESC NULLS LAST, count DESC, party_normalized ASC NULLS FIRST LIMIT 20
""")


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the loaded table per election year, plus one total row, in one pass."""
    t = candidate_table(spark, data_dir)
    return t.rollup("election_year").agg(
        (F.grouping("election_year") == 1).alias("is_total"), _rows().alias("rows")
    ).select(
        F.when(~F.col("is_total"), F.col("election_year")).alias("election_year"), "is_total", "rows"
    )


LOAD_ROW_COUNT_SQL = q.over_t("""
SELECT election_year, false AS is_total, count(*) AS rows FROM t GROUP BY election_year
UNION ALL SELECT NULL, true, count(*) FROM t
""")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten rows of the loaded table, as a quick look after a load."""
    return candidate_table(spark, data_dir).limit(n)
