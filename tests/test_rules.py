"""Rules that hold for rows with a NULL year, repairs that fail, damaged tables and exact shares.

All lines are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ballotframe.functions.rounding import mean_of_shares, sum_of_shares
from ballotframe.operators.contests import with_contest_stats
from ballotframe.plans import candidates as people
from ballotframe.plans import current, reports, turnout
from ballotframe.plans.load import typed_candidates
from ballotframe.sources.schemas import CANDIDATE_SCHEMA, RAW_DISTRICT_SCHEMA


def candidates(spark, *rows):
    return spark.createDataFrame([tuple(r.get(f) for f in CANDIDATE_SCHEMA.names) for r in rows], CANDIDATE_SCHEMA)


def test_a_null_year_is_a_year_and_a_null_code_no_contest(spark):
    b = candidates(
        spark,
        dict(district_code="13-01", name="a", votes=10), dict(district_code="13-01", name="b", votes=5),
        dict(name="c", votes=7), dict(name="d", votes=8, election_year=2024),
    )
    rows = {r.name: r.top for r in with_contest_stats(b, {"top": F.max("votes")}).collect()}
    assert rows == {"a": 10, "b": 10, "c": None, "d": None}


def test_shares_count_in_full(spark):
    shares = spark.createDataFrame([(0.0049999,), (0.0050001,), (None,)], "s double")
    assert shares.agg(mean_of_shares(F.col("s"))).first()[0] == 0.01
    small = spark.createDataFrame([(1e-7,)] * 3, "s double")
    assert small.agg(sum_of_shares(F.col("s"))).first()[0] == 3e-7
    # A value far beyond any share counts in sum and mean alike.
    huge = spark.createDataFrame([(1e25,), (10.0,), (None,)], "s double")
    assert tuple(huge.agg(sum_of_shares(F.col("s")), mean_of_shares(F.col("s"))).first()) == (1e25, 5e24)


def test_reports_shuffle_only_their_columns(spark, tiny_dir):
    plan = reports.party_votes_by_year(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "recommended" not in plan.split("Relation")[0] and "first_kana" not in plan.split("Relation")[0]


@pytest.mark.parametrize("query", [
     current.endorsement_results,
    people.party_switchers, turnout.turnout_by_district, turnout.urban_rural_votes,
])
def test_queries_shuffle_only_their_columns(spark, tiny_dir, query):
    plan = query(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "AS first_kana" not in plan and "AS lastname" not in plan


@pytest.mark.parametrize("query", [ people.candidate_careers])
def test_lines_are_cleaned_once(spark, tiny_dir, query):
    assert not [f for f in query(spark, tiny_dir).inputFiles() if "district_rows" in f]


def test_careers_are_counted_without_copying_rows(spark, tiny_dir):
    assert "Expand" not in people.candidate_careers(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()


def test_a_task_reads_and_writes_without_holding_millions_of_lines(spark):
    typed_candidates(spark.createDataFrame([], RAW_DISTRICT_SCHEMA))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 20
