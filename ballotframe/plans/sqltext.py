"""Building blocks for the cross-check SQL that tests compare the queries with.

The cross-check SQL is written for DuckDB over the landed tables, registered as
views under their table names. It restates each query's rules independently
of the DataFrame code; only the fixed lookup data is shared.
"""

from __future__ import annotations

from ballotframe.functions.lookups import (
    PARTY_ALIASES,
    PREFECTURE_CODES,
    PREFECTURE_SUFFIXES,
)
from ballotframe.functions.numbers import DECIMAL_FORM, INTEGER_FORM
from ballotframe.functions.text import FULLWIDTH_DIGITS, MISSING_TOKENS, WHITESPACE


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


WS = quote(WHITESPACE)
TOKENS = ", ".join(quote(t) for t in ("", *MISSING_TOKENS))


def strip(expr: str) -> str:
    return f"trim({expr}, {WS})"


def clean(expr: str) -> str:
    s = strip(expr)
    return f"(CASE WHEN {s} IN ({TOKENS}) THEN NULL ELSE {s} END)"


def ascii_digits(expr: str) -> str:
    return f"translate({expr}, {quote(FULLWIDTH_DIGITS)}, '0123456789')"


def count_value(expr: str) -> str:
    t = f"replace({ascii_digits(clean(expr))}, ',', '')"
    return (
        f"(CASE WHEN regexp_full_match({t}, {quote(DECIMAL_FORM[1:-1])}) "
        f"THEN try_cast(trunc(try_cast({t} AS DOUBLE)) AS BIGINT) END)"
    )


def share_value(expr: str) -> str:
    t = f"replace({ascii_digits(clean(expr))}, ',', '')"
    d = f"try_cast({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, {quote(DECIMAL_FORM[1:-1])}) AND isfinite({d}) THEN {d} END)"


def strict_value(expr: str) -> str:
    t = ascii_digits(clean(expr))
    return f"(CASE WHEN regexp_full_match({t}, {quote(INTEGER_FORM[1:-1])}) THEN try_cast({t} AS BIGINT) END)"


def flag(expr: str) -> str:
    v = f"lower({clean(expr)})"
    return f"(CASE WHEN {v} IN ('1', '1.0', 'true') THEN true WHEN {v} IN ('0', '0.0', 'false') THEN false END)"


def flag_bad(expr: str) -> str:
    v = f"lower({clean(expr)})"
    return f"coalesce({v} NOT IN ('1', '1.0', 'true', '0', '0.0', 'false'), false)"


def infinite(expr: str) -> str:
    return f"coalesce(regexp_full_match(replace({strip(expr)}, ',', ''), '[+-]?(inf|infinity)', 'i'), false)"


def party(expr: str) -> str:
    whens = " ".join(f"WHEN {quote(a)} THEN {quote(s)}" for a, s in sorted(PARTY_ALIASES.items()))
    return f"(CASE {expr} {whens} ELSE {expr} END)"


def pref_code(expr: str) -> str:
    ends = " OR ".join(f"suffix({expr}, {quote(s)})" for s in PREFECTURE_SUFFIXES)
    full = (
        f"(CASE WHEN {expr} = '北海道' THEN {expr} WHEN {expr} = '東京' THEN '東京都' "
        f"WHEN {expr} IN ('京都', '大阪') THEN {expr} || '府' "
        f"WHEN NOT ({ends}) THEN {expr} || '県' ELSE {expr} END)"
    )
    whens = " ".join(f"WHEN {quote(n)} THEN {quote(c)}" for n, c in PREFECTURE_CODES.items())
    return f"(CASE {full} {whens} END)"


def dist_code(code: str, district: str) -> str:
    num = f"regexp_extract({ascii_digits(district)}, '([0-9]+)区', 1)"
    return f"(CASE WHEN {num} <> '' THEN {code} || '-' || lpad({num}, CAST(greatest(length({num}), 2) AS INTEGER), '0') END)"


def round_ratio(num: str, den: str, places: int) -> str:
    """num/den rounded half away from zero, exactly, as a double (integral inputs)."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"((abs({n}) * {10**places} * 2 + abs({d})) // (2 * abs({d})))"
    return f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * CAST({q} AS DOUBLE) / {float(10**places)} + 0.0 END)"


def pct(part: str, whole: str, places: int = 2) -> str:
    return round_ratio(f"CAST({part} AS HUGEINT) * 100", whole, places)


def exact_share(expr: str) -> str:
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18))"


def mean_share(expr: str, places: int = 2) -> str:
    units = f"CAST({exact_share(expr)} * 1000000000000 AS HUGEINT)"
    return round_ratio(f"sum({units})", f"count({expr}) * 1000000000000", places)


def mean_int(expr: str, places: int = 1) -> str:
    return round_ratio(f"sum({expr})", f"count({expr})", places)


# T: the typed candidate table from district_rows.
CANDIDATE_TABLE_SQL = f"""
SELECT
  {clean('prefecture')} AS prefecture,
  {pref_code(clean('prefecture'))} AS prefecture_code,
  {clean('district')} AS district,
  {dist_code(pref_code(clean('prefecture')), clean('district'))} AS district_code,
  {strict_value('dist_no')} AS dist_no,
  {clean('name')} AS name,
  {clean('yomi')} AS yomi,
  {clean('lastname')} AS lastname,
  {clean('firstname')} AS firstname,
  {clean('last_kana')} AS last_kana,
  {clean('first_kana')} AS first_kana,
  {count_value('age')} AS age,
  {clean('party')} AS party,
  {party(clean('party'))} AS party_normalized,
  {clean('party')} AS party_original,
  {clean('recommended')} AS recommended,
  {clean('status')} AS status,
  {count_value('previous')} AS previous,
  {flag('duplicate')} AS duplicate,
  {flag('win_smd')} AS win_smd,
  {flag('win_pr')} AS win_pr,
  {count_value('votes')} AS votes,
  {share_value('vshare')} AS vshare,
  {clean('data_type')} AS data_type,
  {strict_value('election_year')} AS election_year
FROM district_rows
WHERE NOT ({infinite('votes')} OR {infinite('age')} OR {infinite('previous')})
  AND NOT ({flag_bad('duplicate')} OR {flag_bad('win_smd')} OR {flag_bad('win_pr')})
"""

_KEY = ("election_year", "district_code", "name", "party_normalized", "votes")
_COLUMNS = (
    "prefecture", "prefecture_code", "district", "district_code", "dist_no", "name", "yomi",
    "lastname", "firstname", "last_kana", "first_kana", "age", "party", "party_normalized",
    "party_original", "recommended", "status", "previous", "duplicate", "win_smd", "win_pr",
    "votes", "vshare", "data_type", "election_year",
)
_TIE_BREAK = ", ".join(f"{c} ASC NULLS FIRST" for c in _COLUMNS if c not in _KEY)
_FIRST_COLUMNS = ("win_smd", "win_pr", "vshare", "age", "previous", "duplicate", "prefecture_code", "district", "status")

# B: one row per logical key, the smallest prefecture first (NULL first); further
# ties go to the row whose winner flags and other first columns sort first, then the rest.
DEDUPED_TABLE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY election_year, district_code, name, party_normalized, votes
    ORDER BY prefecture ASC NULLS FIRST, {', '.join(f'{c} ASC NULLS FIRST' for c in _FIRST_COLUMNS)},
      {_TIE_BREAK}) AS rn
  FROM t) WHERE rn = 1
"""


def over_t(select: str) -> str:
    """A query over T."""
    return f"WITH t AS ({CANDIDATE_TABLE_SQL}) {select}"


def over_b(select: str) -> str:
    """A query over B (T reduced to one row per logical key)."""
    return f"WITH t AS ({CANDIDATE_TABLE_SQL}), b AS ({DEDUPED_TABLE_SQL}) {select}"


# T with each row's lineage and its object's landing time.
CANDIDATE_LINEAGE_SQL = (
    CANDIDATE_TABLE_SQL.replace("SELECT\n", "SELECT\n  object_name, line_no, landed_at,\n", 1).replace(
        "FROM district_rows\n",
        "FROM (SELECT d.*, l.landed_at FROM district_rows d LEFT JOIN landings l ON d.object_name = l.object_name)\n",
        1,
    )
)

# The merged table: per logical key, the row of the earliest landed object, lowest line first.
MERGED_TABLE_SQL = f"""
SELECT * EXCLUDE (rn, object_name, line_no, landed_at) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY election_year, district_code, name, party_normalized, votes
    ORDER BY landed_at ASC NULLS LAST, object_name, line_no, {_TIE_BREAK}) AS rn
  FROM ({CANDIDATE_LINEAGE_SQL})) WHERE rn = 1
"""

# The current table: per entry, the version that landed last.
CURRENT_TABLE_SQL = f"""
SELECT * EXCLUDE (rn, object_name, line_no, landed_at) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY election_year, district_code, name, party_normalized,
      CASE WHEN district_code IS NULL OR name IS NULL THEN votes END
    ORDER BY landed_at DESC NULLS LAST, object_name DESC, line_no DESC) AS rn
  FROM ({CANDIDATE_LINEAGE_SQL})) WHERE rn = 1
"""


def over_c(rest: str) -> str:
    """A query over the current table; ``rest`` may begin with further named subqueries."""
    return f"WITH c AS ({CURRENT_TABLE_SQL}) {rest}"
