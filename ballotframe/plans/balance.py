"""Regional balance between district and PR results, and how incumbents fared.

``block_balance`` sets the district seats a party won in the prefectures of
each PR block beside the PR seats it won in that block. ``incumbent_survival``
counts, per party and year, incumbents who kept a seat through the district
or the PR list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.functions.lookups import PREFECTURE_CODES
from ballotframe.functions.rounding import pct
from ballotframe.plans import sqltext as q
from ballotframe.plans.load import deduplicated_candidates
from ballotframe.plans.pr import PR_BLOCK_SUPPORT_SQL, pr_block_support

# The eleven PR blocks and the prefectures (short names) that form each one.
PR_BLOCKS = {
    "北海道": ("北海道",),
    "東北": ("青森", "岩手", "宮城", "秋田", "山形", "福島"),
    "北関東": ("茨城", "栃木", "群馬", "埼玉"),
    "南関東": ("千葉", "神奈川", "山梨"),
    "東京": ("東京",),
    "北陸信越": ("新潟", "富山", "石川", "福井", "長野"),
    "東海": ("岐阜", "静岡", "愛知", "三重"),
    "近畿": ("滋賀", "京都", "大阪", "兵庫", "奈良", "和歌山"),
    "中国": ("鳥取", "島根", "岡山", "広島", "山口"),
    "四国": ("徳島", "香川", "愛媛", "高知"),
    "九州": ("福岡", "佐賀", "長崎", "熊本", "大分", "宮崎", "鹿児島", "沖縄"),
}

BLOCK_OF_CODE = {
    code: block
    for block, members in PR_BLOCKS.items()
    for name, code in PREFECTURE_CODES.items()
    if name in members or name[:-1] in members
}


def block_of(code: Column) -> Column:
    """The PR block of a two-digit prefecture code; NULL when unknown."""
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in sorted(BLOCK_OF_CODE.items()) for x in kv]), code)


def block_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """District seats won in each PR block's prefectures against PR seats, per party and year."""
    b = deduplicated_candidates(spark, data_dir)
    smd = b.where(F.col("win_smd") & F.col("party_normalized").isNotNull()).groupBy(
        "election_year", block_of(F.col("prefecture_code")).alias("block"), "party_normalized"
    ).agg(F.count(F.lit(1)).alias("district_seats")).where(F.col("block").isNotNull()).alias("s")
    prs = pr_block_support(spark, data_dir).where(F.col("party_normalized").isNotNull()).select(
        "election_year", "block", "party_normalized", F.coalesce(F.col("pr_wins"), F.lit(0)).alias("pr_seats")
    ).alias("p")
    keys = ["election_year", "block", "party_normalized"]
    cond = [F.col(f"s.{k}") == F.col(f"p.{k}") for k in keys]
    j = smd.join(prs, cond, "full")
    ds = F.coalesce(F.col("district_seats"), F.lit(0)).cast("long")
    ps = F.coalesce(F.col("pr_seats"), F.lit(0)).cast("long")
    return j.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"p.{k}")).alias(k) for k in keys],
        ds.alias("district_seats"), ps.alias("pr_seats"), (ds + ps).alias("total_seats"),
        pct(ds, ds + ps).alias("district_share_pct"),
    ).where((F.col("district_seats") > 0) | (F.col("pr_seats") > 0))


def _block_case(expr: str) -> str:
    whens = " ".join(f"WHEN {q.quote(c)} THEN {q.quote(b)}" for c, b in sorted(BLOCK_OF_CODE.items()))
    return f"(CASE {expr} {whens} END)"


BLOCK_BALANCE_SQL = q.over_b(f"""
, {PR_BLOCK_SUPPORT_SQL.strip().removeprefix('WITH ').rsplit('SELECT * FROM p', 1)[0]}
, s AS (SELECT election_year, {_block_case('prefecture_code')} AS block, party_normalized, count(*) AS ds
        FROM b WHERE win_smd AND party_normalized IS NOT NULL GROUP BY ALL),
s2 AS (SELECT * FROM s WHERE block IS NOT NULL),
r AS (SELECT election_year, block, party_normalized, coalesce(pr_wins, 0) AS ps FROM p WHERE party_normalized IS NOT NULL),
j AS (SELECT coalesce(s2.election_year, r.election_year) AS election_year, coalesce(s2.block, r.block) AS block,
        coalesce(s2.party_normalized, r.party_normalized) AS party_normalized,
        CAST(coalesce(ds, 0) AS BIGINT) AS district_seats, CAST(coalesce(ps, 0) AS BIGINT) AS pr_seats
      FROM s2 FULL OUTER JOIN r ON s2.election_year = r.election_year AND s2.block = r.block
        AND s2.party_normalized = r.party_normalized)
SELECT *, district_seats + pr_seats AS total_seats, {q.pct('district_seats', 'district_seats + pr_seats')} AS district_share_pct
FROM j WHERE district_seats > 0 OR pr_seats > 0
""")


def incumbent_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incumbents per party and year, how many kept a seat by district or PR list, and the rate."""
    b = deduplicated_candidates(spark, data_dir).where(F.col("status") == "前")
    smd = F.coalesce(F.col("win_smd"), F.lit(False))
    revived = ~smd & F.coalesce(F.col("win_pr"), F.lit(False))
    g = b.groupBy("election_year", "party_normalized").agg(
        F.count(F.lit(1)).alias("incumbents"),
        F.count_if(smd).alias("kept_district"),
        F.count_if(revived).alias("revived_pr"),
    )
    kept = F.col("kept_district") + F.col("revived_pr")
    return g.select(
        "*", (F.col("incumbents") - kept).alias("lost"), pct(kept, F.col("incumbents")).alias("survival_pct")
    )


INCUMBENT_SURVIVAL_SQL = q.over_b(f"""
SELECT *, incumbents - kept_district - revived_pr AS lost,
  {q.pct('kept_district + revived_pr', 'incumbents')} AS survival_pct FROM (
  SELECT election_year, party_normalized, count(*) AS incumbents,
    count(CASE WHEN coalesce(win_smd, false) THEN 1 END) AS kept_district,
    count(CASE WHEN NOT coalesce(win_smd, false) AND coalesce(win_pr, false) THEN 1 END) AS revived_pr
  FROM b WHERE status = '前' GROUP BY ALL)
""")
