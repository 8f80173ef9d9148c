"""Queries without a fixed output: checked against brute force, built rows or held-out accuracy."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ballotframe.functions.text import WHITESPACE
from ballotframe.plans import candidates, identity, load, model, party_labels


def test_vote_quartiles_sit_near_their_exact_positions(spark, small_dir):
    approx = {(r.election_year, r.party_normalized): r for r in candidates.vote_quantiles_approx(spark, small_dir).collect()}
    b = load.deduplicated_candidates(spark, small_dir).where(F.col("votes").isNotNull())
    groups = defaultdict(list)
    for r in b.select("election_year", "party_normalized", "votes").collect():
        groups[(r.election_year, r.party_normalized)].append(r.votes)
    assert set(groups) == set(approx)
    for key, votes in groups.items():
        votes.sort()
        n = len(votes)
        row = approx[key]
        assert row.n == n and row.p25 <= row.p50 <= row.p75
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(votes) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_distinct_names_within_five_percent(spark, small_dir):
    approx = {(r.election_year, r.party_normalized): r for r in candidates.distinct_candidates_approx(spark, small_dir).collect()}
    b = load.deduplicated_candidates(spark, small_dir).where(F.col("name").isNotNull())
    names, rows = defaultdict(set), defaultdict(int)
    for r in b.select("election_year", "party_normalized", "name").collect():
        key = (r.election_year, r.party_normalized)
        names[key].add("".join(ch for ch in r.name if ch not in WHITESPACE))
        rows[key] += 1
    for key, exact in names.items():
        assert approx[key].rows == rows[key]
        assert abs(approx[key].approx_names - len(exact)) <= round(0.05 * len(exact))


def test_identity_links_variants_but_not_strangers(spark):
    cols = "election_year long, district_code string, name string, yomi string, lastname string, firstname string, party_normalized string, votes long"
    rows = [
        (2017, "13-01", "山田 太郎", "やまだ たろう", "山田", "太郎", "A", 1),
        (2021, "13-01", "山田　太郎", "やまだ たろう", "山田", "太郎", "A", 2),   # spacing
        (2024, "13-01", "山田 太朗", "やまだ たろう", "山田", "太朗", "A", 3),   # spelling of the given name
        (2024, "13-02", "山田 太郎", "やまだ たろ", "山田", "太郎", "B", 4),     # reading
        (2024, "27-01", "佐藤 花子", "さとう はなこ", "佐藤", "花子", "C", 5),
        (2024, "27-02", "佐藤 一郎", "さとう いちろう", "佐藤", "一郎", "C", 6),
        (2024, "27-03", "佐藤花子", None, "佐藤", "花子", "C", 7),              # no reading
        (2024, "27-04", None, "さとう いちろう", "佐藤", "一郎", "C", 8),        # no name
        (2024, "27-05", None, None, None, None, "C", 9),
        (2024, "27-06", None, None, None, None, "C", 10),
    ]
    b = spark.createDataFrame(rows, cols)
    ids = {r.votes: r.person_id for r in identity.candidate_identity_of(spark, b).collect()}
    assert ids[1] == ids[2] == ids[3] == ids[4]
    assert len({ids[1], ids[5], ids[6]}) == 3
    assert ids[7] == ids[5] and ids[8] == ids[6]
    assert ids[9] is None and ids[10] is None and len(ids) == len(rows)


def test_label_suggestions(spark, tiny_dir):
    got = {r.label: r for r in party_labels.party_label_matching(spark, tiny_dir).collect()}
    for label, row in got.items():
        assert 0.0 <= row.score <= 1.0
        if row.suggested_party is not None:
            assert row.suggested_party in party_labels.STANDARD_NAMES
    if "れい" in got:
        assert got["れい"].suggested_party == "れいわ新選組"


def counted_reads(spark, b):
    """``b`` and a counter of how often its rows are made."""
    reads = spark.sparkContext.accumulator(0)

    def read(votes):
        reads.add(1)
        return votes

    return b.withColumn("votes", F.udf(read, "long")("votes")), reads


def test_identity_makes_its_rows_once(spark):
    rows = [(2021, "13-01", f"山田 {i}郎", f"やまだ {i % 3}", "山田", f"{i}郎", "A", i) for i in range(9)]
    b, reads = counted_reads(spark, spark.createDataFrame(rows, "election_year long, district_code string, name string, yomi string, lastname string, firstname string, party_normalized string, votes long"))
    assert len(identity.candidate_identity_of(spark, b).collect()) == len(rows) == reads.value


def test_win_model_scores_after_a_load_has_counted_its_rows(spark, tiny_dir):
    counted = Observation()
    spark.range(3).observe(counted, F.count("*").alias("rows")).collect()
    assert counted.get["rows"] == 3 and model.win_model(spark, tiny_dir).where("win_probability IS NULL").count() == 0


def test_win_model_makes_its_rows_once(spark):
    rows = [(year, "13-01", f"n{i}", "A", i, "新", "13", i % 2 == 0, 40 + i, i, False, None) for year in (2021, 2024) for i in range(6)]
    b, reads = counted_reads(spark, spark.createDataFrame(rows, "election_year long, district_code string, name string, party_normalized string, votes long, status string, prefecture_code string, win_smd boolean, age long, previous long, duplicate boolean, recommended string"))
    assert len(model.win_model_of(b).collect()) == 6
    # Once for the rows and once for the sizes of their contests.
    assert reads.value <= 2 * len(rows)


def test_win_model_ranks_winners_on_held_out_year(spark, small_dir):
    scored = model.win_model(spark, small_dir)
    b = load.deduplicated_candidates(spark, small_dir).where(
        (F.col("election_year") == 2024) & F.col("win_smd").isNotNull()
    )
    keys = ["election_year", "district_code", "name", "party_normalized", "votes"]
    joined = scored.join(b.select(*keys, F.col("win_smd").cast("double").alias("label")), [
        scored[k].eqNullSafe(b[k]) for k in keys
    ])
    auc = BinaryClassificationEvaluator(rawPredictionCol="win_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.70
    assert scored.where(F.col("win_probability").isNull()).count() == 0
    assert scored.count() == load.deduplicated_candidates(spark, small_dir).where(F.col("election_year") == 2024).count()


def test_data_dir_is_used(small_dir):
    assert os.path.isdir(small_dir)
