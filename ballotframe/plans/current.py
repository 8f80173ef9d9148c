"""The current candidate table: each entry as its latest landed version has it.

Corrections land later than the lines they correct. Here they replace them,
while the loaded table keeps every version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.functions.lookups import normalize_party
from ballotframe.functions.rounding import pct
from ballotframe.functions.text import clean_text
from ballotframe.plans.load import district_lines, typed_with_reason
from ballotframe.sources.schemas import CANDIDATE_COLUMNS
from ballotframe.sources.sinks import read_partitioned
from ballotframe.sources.tables import read_table, run_dir

ENTRY = ("election_year", "district_code", "name", "party_normalized")


def latest_versions(lines: DataFrame, landings: DataFrame, columns: Sequence[str] = CANDIDATE_COLUMNS) -> DataFrame:
    """One row per entry, from its version that landed last.

    Versions agree in year, district, name and party; without a district or a
    name their votes must agree too. An object missing from ``landings`` counts as
    the earliest. Then the largest object name and the highest line number win.
    Beside those four, only ``columns`` are read, shuffled and returned.
    """
    typed = typed_with_reason(lines).where(F.col("reason").isNull())
    timed = typed.join(landings.select("object_name", "landed_at"), "object_name", "left")
    unnamed = F.col("district_code").isNull() | F.col("name").isNull()
    payload = [c for c in CANDIDATE_COLUMNS if c in columns and c not in ENTRY]
    last = F.max(F.struct("landed_at", "object_name", "line_no", *payload)).alias("last")
    groups = timed.groupBy(*ENTRY, unnamed.alias("unnamed"), F.when(unnamed, F.col("votes")).alias("own_votes"))
    return groups.agg(last).select(*[F.col(c if c in ENTRY else f"last.{c}").alias(c) for c in CANDIDATE_COLUMNS if c in ENTRY or c in payload])


def current_candidates(spark: SparkSession, data_dir: str, columns: Sequence[str] = CANDIDATE_COLUMNS) -> DataFrame:
    """The latest version of every entry among all landed district lines, or just ``columns`` of it beside the entry."""
    return latest_versions(district_lines(spark, data_dir), read_table(spark, data_dir, "landings"), columns)


def current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current table, partitioned by election year, and return it."""
    path = f"{run_dir(spark, 'current_results')}/candidates"
    current_candidates(spark, data_dir).write.partitionBy("election_year").parquet(path)
    return read_partitioned(spark, path)


def endorsement_results_of(current: DataFrame) -> DataFrame:
    """Candidates, winners and votes per year, party and endorser; NULL stands for no endorser."""
    names = F.transform(F.split("recommended", "・"), lambda n: normalize_party(clean_text(n)))
    endorsers = F.array_distinct(F.filter(names, lambda n: n.isNotNull()))
    each = current.select("election_year", "party_normalized", "win_smd", "votes", F.explode_outer(endorsers).alias("endorser"))
    return each.groupBy("election_year", "party_normalized", "endorser").agg(
        F.count("*").alias("candidates"), F.count_if("win_smd").alias("winners"), F.sum("votes").alias("votes")
    ).withColumn("win_rate_pct", pct(F.col("winners"), F.col("candidates")))


def endorsement_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """How candidates fared with each endorsing party, beside those whom nobody endorsed."""
    return endorsement_results_of(current_candidates(spark, data_dir, ["recommended", "win_smd", "votes"]))
