"""Schemas of the landed raw files and of the typed candidate table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 21 fields of a landed districts file, in file order. Fields are bound by
# position, never by header name.
DISTRICT_FIELDS = (
    "prefecture", "dist_no", "district", "name", "yomi", "lastname", "firstname",
    "last_kana", "first_kana", "age", "party", "recommended", "status", "previous",
    "duplicate", "win_smd", "win_pr", "votes", "vshare", "data_type", "election_year",
)

# Fields of the two PR files, in file order, followed by the two landing tags.
PR_LIST_FIELDS = ("block", "party", "name", "rank", "win_pr", "data_type", "election_year")
PR_PARTY_FIELDS = ("block", "party", "votes", "vshare", "pr_wins", "data_type", "election_year")

# Landed fields per dataset kind.
FIELDS_BY_KIND = {
    "districts": DISTRICT_FIELDS,
    "pr_candidates": PR_LIST_FIELDS,
    "pr_parties": PR_PARTY_FIELDS,
}

# Raw table of landed lines per dataset kind.
ROWS_TABLE_BY_KIND = {
    "districts": "district_rows",
    "pr_candidates": "pr_list_rows",
    "pr_parties": "pr_party_rows",
}


def text_schema(fields: tuple[str, ...] | list[str]) -> StructType:
    """All-text schema, so that no value is reinterpreted while reading."""
    return StructType([StructField(f, StringType(), True) for f in fields])


RAW_DISTRICT_SCHEMA = text_schema(DISTRICT_FIELDS)

# The typed candidate table, in column order.
CANDIDATE_SCHEMA = StructType(
    [
        StructField("prefecture", StringType()),
        StructField("prefecture_code", StringType()),
        StructField("district", StringType()),
        StructField("district_code", StringType()),
        StructField("dist_no", LongType()),
        StructField("name", StringType()),
        StructField("yomi", StringType()),
        StructField("lastname", StringType()),
        StructField("firstname", StringType()),
        StructField("last_kana", StringType()),
        StructField("first_kana", StringType()),
        StructField("age", LongType()),
        StructField("party", StringType()),
        StructField("party_normalized", StringType()),
        StructField("party_original", StringType()),
        StructField("recommended", StringType()),
        StructField("status", StringType()),
        StructField("previous", LongType()),
        StructField("duplicate", BooleanType()),
        StructField("win_smd", BooleanType()),
        StructField("win_pr", BooleanType()),
        StructField("votes", LongType()),
        StructField("vshare", DoubleType()),
        StructField("data_type", StringType()),
        StructField("election_year", LongType()),
    ]
)
CANDIDATE_COLUMNS = tuple(f.name for f in CANDIDATE_SCHEMA.fields)

# The logical key of a candidate row. It is not enforced on load.
LOGICAL_KEY = ("election_year", "district_code", "name", "party_normalized", "votes")
