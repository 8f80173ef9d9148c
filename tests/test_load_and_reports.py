"""The typed load and the reports on small tables built here, including odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from ballotframe.plans import reports
from ballotframe.plans.load import dedupe_candidates, rejected_lines, typed_candidates
from ballotframe.sources.schemas import DISTRICT_FIELDS, LOGICAL_KEY
from ballotframe.operators.dedup import repeated_keys


def raw_lines(spark, rows):
    """Raw district lines: dicts of field -> text, missing fields NULL."""
    data = [(f"obj{i // 100}", i + 2, *[r.get(f) for f in DISTRICT_FIELDS]) for i, r in enumerate(rows)]
    cols = ", ".join(["object_name string", "line_no long", *[f"{f} string" for f in DISTRICT_FIELDS]])
    return spark.createDataFrame(data, cols)


def cand(year, pref, dist, name, party, votes, win_smd="0", win_pr="0", **extra):
    row = {
        "prefecture": pref, "district": dist, "name": name, "party": party, "votes": votes,
        "win_smd": win_smd, "win_pr": win_pr, "election_year": str(year), "data_type": "districts",
        "vshare": extra.pop("vshare", "10.0"), "age": extra.pop("age", "50"), "duplicate": extra.pop("duplicate", "0"),
    }
    row.update(extra)
    return row


def test_typical_row_cases(spark):
    raw = raw_lines(spark, [
        cand(2024, "東京都", "東京1区", " 山田太郎 ", "自民", "50,000", age="45", vshare="35.5", win_smd=1),
        cand(2024, "大阪府", "大阪3区", "佐藤", "新党X", "", age=None, win_smd="1", win_pr="0", duplicate="1"),
        cand(2024, "東京", "東京１区", "NA", "NA", "nan", age="nan"),
    ])
    t = typed_candidates(raw).collect()
    first, second, third = t
    assert (first.votes, first.age, first.vshare, first.name) == (50000, 45, 35.5, "山田太郎")
    assert (first.prefecture_code, first.district_code, first.party_normalized) == ("13", "13-01", "自由民主党")
    assert (second.votes, second.age, second.party_normalized, second.party_original) == (None, None, "新党X", "新党X")
    assert (second.district_code, second.win_smd, second.win_pr, second.duplicate) == ("27-03", True, False, True)
    assert (third.name, third.party, third.party_normalized, third.votes, third.age) == (None, None, None, None, None)
    assert third.district_code == "13-01"


def test_rejected_rows_and_law(spark):
    rows = [
        cand(2024, "東京", "東京1区", "a", "自民", "inf"),
        cand(2024, "東京", "東京1区", "b", "自民", "100", win_smd="yes"),
        cand(2024, "東京", "東京1区", "c", "自民", "-Infinity", win_smd="2"),
        cand(2024, "東京", "東京1区", "d", "自民", "nan"),
        {},  # an all-empty line
    ]
    raw = raw_lines(spark, rows)
    rejected = {r.line_no: r.reason for r in rejected_lines(raw).collect()}
    assert rejected == {2: "infinite_number", 3: "bad_flag", 4: "infinite_number"}
    assert typed_candidates(raw).count() + len(rejected) == raw.count()


def test_both_flags_count_differently(spark):
    raw = raw_lines(spark, [cand(2024, "東京", "東京1区", "a", "自民", "100", win_smd="1", win_pr="1")])
    b = dedupe_candidates(typed_candidates(raw))
    assert reports.party_votes_by_year_of(b).first().total_winners == 2
    assert reports.party_summary_of(b).first().total_winners == 1


def test_fix_duplicates_is_idempotent_and_clears_check(spark):
    base = [cand(2024, "東京", "東京1区", "a", "自民", "100"), cand(2024, "東京都", "東京1区", "a", "自民", "100")]
    t = typed_candidates(raw_lines(spark, base + base + [cand(2024, None, None, None, None, None)] * 3))
    assert repeated_keys(t, LOGICAL_KEY).count() == 2
    b = dedupe_candidates(t)
    assert repeated_keys(b, LOGICAL_KEY).count() == 0
    assert sorted(map(tuple, dedupe_candidates(b).collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    kept = b.where(F.col("name") == "a").first()
    assert kept.prefecture == "東京"


def test_two_spellings_multiply_prefecture_rows(spark):
    rows = [
        cand(2021, "東京", "東京1区", "a", "自民", "100", win_smd="1"),
        cand(2021, "東京都", "東京2区", "b", "立民", "90", win_smd="1"),
    ]
    b = dedupe_candidates(typed_candidates(raw_lines(spark, rows)))
    out = reports.prefecture_analysis_of(b).collect()
    assert len(out) == 4
    assert {r.total_districts for r in out} == {1}


def test_null_party_appears_once_per_year_in_comparison(spark):
    rows = [cand(2021, "東京", "東京1区", "a", None, "100"), cand(2024, "東京", "東京1区", "b", None, "90")]
    b = dedupe_candidates(typed_candidates(raw_lines(spark, rows)))
    out = reports.election_comparison_of(b).collect()
    assert len(out) == 2 and all(r.party_normalized is None for r in out)
    gone = [r for r in out if r.candidates_2021 == 1][0]
    assert gone.vote_change_pct == -100.0 and gone.seat_change_pct is None


def test_close_races(spark):
    rows = [
        # a duplicated leader takes both places: the contest drops out
        cand(2024, "東京", "東京1区", "a", "自民", "100"), cand(2024, "東京", "東京1区", "a", "立民", "100"),
        cand(2024, "東京", "東京1区", "z", "共産", "10"),
        # a lone candidate: no runner-up
        cand(2024, "東京", "東京2区", "b", "自民", "100"),
        # tied votes: margin 0, ordered by name
        cand(2024, "東京", "東京3区", "d", "公明", "70745"), cand(2024, "東京", "東京3区", "c", "自民", "70745"),
        cand(2024, "東京", "東京4区", "e", "自民", "70869"), cand(2024, "東京", "東京4区", "f", "立民", "70745"),
    ]
    b = dedupe_candidates(typed_candidates(raw_lines(spark, rows)))
    races = {r.district_code: r for r in reports.contest_top_two_of(b).collect()}
    assert set(races) == {"13-03", "13-04"}
    assert (races["13-03"].first_place_name, races["13-03"].vote_margin, races["13-03"].margin_pct) == ("c", 0, 0.0)
    assert (races["13-04"].vote_margin, races["13-04"].margin_pct) == (124, 0.09)
