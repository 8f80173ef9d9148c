"""Cleaning, parsing, lookup and rounding expressions on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ballotframe.functions import (
    clean_text,
    district_code,
    flag_invalid,
    flag_value,
    is_infinite_text,
    normalize_party,
    pct,
    prefecture_code,
    round_ratio,
    strict_integer,
    truncated_count,
)
from ballotframe.functions.lookups import PARTY_ALIASES, PREFECTURE_CODES, alias_table
from ballotframe.functions.numbers import decimal_number
from ballotframe.functions.text import WHITESPACE, strip
from ballotframe.plans.load import typed_candidates
from ballotframe.sources.schemas import RAW_DISTRICT_SCHEMA


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whitespace_set_matches_python():
    assert len(WHITESPACE) == 29
    assert "　" in WHITESPACE and " " in WHITESPACE and "\t" in WHITESPACE


def test_strip_and_missing_tokens(spark):
    values = [" 山田太郎 ", "\t東京　", " 大阪府", "   ", "0", "NA", "nan", "None", "na", "", None, "山田 太郎"]
    got = one_column(spark, values, clean_text)
    assert got == ["山田太郎", "東京", "大阪府", None, "0", None, None, None, "na", None, None, "山田 太郎"]


def test_cleaning_twice_changes_nothing(spark):
    values = [" a ", "　b", "NA", "x y", None]
    once = one_column(spark, values, clean_text)
    twice = one_column(spark, once, clean_text)
    assert once == twice


def test_counts_truncate_toward_zero(spark):
    values = ["45.9", "-45.9", "1e3", "１２", "1d", "NA", "1_000", "50,000", "35.5", ".5", "0x1p3", "inf", None]
    assert one_column(spark, values, truncated_count) == [45, -45, 1000, 12, None, None, None, 50000, 35, 0, None, None, None]


def test_strict_integers(spark):
    assert one_column(spark, ["7", "1.0", "1,000", "２０２４", "+3", "NA"], strict_integer) == [7, None, None, 2024, 3, None]


def test_shares_are_finite_doubles(spark):
    assert one_column(spark, ["35.5", "nan", "1e999", " 12.3 ", "inf"], decimal_number) == [35.5, None, None, 12.3, None]


def test_infinity_spellings(spark):
    values = ["inf", "-Infinity", " +INF ", "in,f", "nan", "12", None, "1,inf"]
    assert one_column(spark, values, is_infinite_text) == [True, True, True, True, False, False, False, False]


def test_flags(spark):
    values = ["1", "0", "1.0", "0.0", "true", "FALSE", "NA", "", None, "2", "-1", "yes"]
    assert one_column(spark, values, flag_value) == [True, False, True, False, True, False, None, None, None, None, None, None]
    assert one_column(spark, values, flag_invalid) == [False] * 9 + [True, True, True]


def test_party_aliases(spark):
    values = ["自民", "立民", "維新", "新党X", "れい", "Ｎ党", None, "無所"]
    got = one_column(spark, values, normalize_party)
    assert got == ["自由民主党", "立憲民主党", "日本維新の会", "新党X", "れい", "Ｎ党", None, "無所属"]
    assert len(PARTY_ALIASES) == 19


def test_conflicting_aliases_are_rejected():
    with pytest.raises(ValueError):
        alias_table({"A党": ("a",), "B党": ("a",)})


def test_prefecture_codes(spark):
    values = ["京都", "東京", "東京都", "岩手", "北海道", "不明", "大阪府", "沖縄", None]
    got = one_column(spark, values, prefecture_code)
    assert got == ["26", "13", "13", "03", "01", None, "27", "47", None]
    assert len(PREFECTURE_CODES) == 47


def test_district_codes(spark):
    df = spark.createDataFrame(
        [("東京", "東京10区"), ("東京", "東京123区"), ("東京", "東京１区"), ("東京", "東京"), ("不明", "不明1区"),
         ("東京都", "東京1区"), ("大阪府", "大阪3区")],
        "p string, d string",
    )
    got = [r[0] for r in df.select(district_code(prefecture_code("p"), F.col("d"))).collect()]
    assert got == ["13-10", "13-123", "13-01", None, None, "13-01", "27-03"]


@pytest.mark.parametrize(
    "num, den, places, want",
    [
        (132 * 100, 266, 2, 49.62),
        (2 * 100, 3, 2, 66.67),
        (-55 * 100, 187, 2, -29.41),
        (-6758398 * 100, 27626157, 2, -24.46),
        (157041 * 100, 71826, 2, 218.64),
        (124 * 100, 70869 + 70745, 2, 0.09),
        (20867759, 266, 0, 78450.0),
        (1005, 1000, 2, 1.01),
        (-1005, 1000, 2, -1.01),
        (1, 0, 2, None),
    ],
)
def test_exact_rounding(spark, num, den, places, want):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(round_ratio(F.col("n"), F.col("d"), places)).first()[0] == want


def test_pct_of_zero_whole_is_null(spark):
    df = spark.createDataFrame([(5, 0), (0, 5)], "a long, b long")
    assert [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()] == [None, 0.0]


def test_every_prefecture_is_in_one_pr_block():
    from ballotframe.plans.balance import BLOCK_OF_CODE, PR_BLOCKS

    assert sorted(BLOCK_OF_CODE) == sorted(PREFECTURE_CODES.values())
    assert sum(len(m) for m in PR_BLOCKS.values()) == 47 and len(PR_BLOCKS) == 11


def test_a_trailing_point_ends_a_number(spark):
    row = spark.createDataFrame([("45.", "1,045.", ".")], "a string, b string, c string").select(*[truncated_count(c) for c in "abc"]).first()
    assert tuple(row) == (45, 1045, None)


def test_strip_removes_only_white_space_at_the_ends(spark):
    inner = ["a", "7", "~", "、", "山 田", "\x7f", "é", "😀", "\u200b"]
    texts = [*inner, "", None, *WHITESPACE, *[f"{s}{t}" for s in WHITESPACE for t in inner], *[f"{t}{s}" for s in WHITESPACE for t in inner]]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip("t").alias("s")).collect()
    assert all(r.s == (None if r.t is None else r.t.strip()) for r in found)


def test_long_rows_are_cleaned_by_compiled_code(spark):
    typed_candidates(spark.createDataFrame([], RAW_DISTRICT_SCHEMA))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
