"""The current table on landed lines made up for the test."""

from __future__ import annotations

from datetime import datetime

from ballotframe.plans import current
from ballotframe.sources.schemas import DISTRICT_FIELDS


def lines_of(spark, *rows):
    fields = ["object_name", "line_no", *DISTRICT_FIELDS]
    schema = ", ".join(f"{f} {'long' if f == 'line_no' else 'string'}" for f in fields)
    base = dict(prefecture="東京", district="東京1区", party="自民", election_year="2024", win_smd="1")
    return spark.createDataFrame([tuple((base | r).get(f) for f in fields) for r in rows], schema)


def test_later_landings_replace_earlier_ones(spark):
    lines = lines_of(
        spark,
        dict(object_name="b", line_no=2, name="山田", votes="70310", recommended="立憲・国民・ 国民 "),
        dict(object_name="a", line_no=2, name="山田", votes="70124", recommended="NA"),
        dict(object_name="none", line_no=2, name="山田", votes="1"),
        dict(object_name="a", line_no=3, votes="5"), dict(object_name="b", line_no=3, votes="6"),
        dict(object_name="b", line_no=4, votes="6"),
    )
    landings = spark.createDataFrame([("a", datetime(2025, 1, 1)), ("b", datetime(2026, 1, 1))], "object_name string, landed_at timestamp")
    table = current.latest_versions(lines, landings)
    assert sorted((r.name or "", r.votes) for r in table.collect()) == [("", 5), ("", 6), ("山田", 70310)]
    rows = {r.endorser: (r.candidates, r.winners, r.votes, r.win_rate_pct) for r in current.endorsement_results_of(table).collect()}
    assert rows == {"立憲民主党": (1, 1, 70310, 100.0), "国民民主党": (1, 1, 70310, 100.0), None: (2, 2, 11, 100.0)}


def test_current_table_is_reloaded_with_its_types(spark, tiny_dir):
    table = current.current_results(spark, tiny_dir)
    assert dict(table.dtypes)["election_year"] == "bigint" and table.count() == current.current_candidates(spark, tiny_dir).count()
