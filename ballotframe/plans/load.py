"""Typing, cleaning and loading landed district lines.

``typed_candidates`` is the whole transform from raw text lines to the typed
candidate table: a chain of narrow projections (no shuffle, no Python),
shared by the batch load, the incremental load and every report. Lines that
cannot be loaded get a ``reason`` and go to a quarantine instead.
``dedupe_candidates`` reduces the table to one row per logical key; most
reports read its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.functions.flags import flag_invalid, flag_invalid_raw, flag_of_lower, flag_value
from ballotframe.functions.lookups import district_code, normalize_party, prefecture_code
from ballotframe.functions.numbers import (
    count_of_numeric,
    decimal_of_numeric,
    infinite_raw,
    numeric_text_of_clean,
    strict_of_clean,
)
from ballotframe.functions.text import clean_text, null_if_missing, strip
from ballotframe.operators.dedup import keep_first_per_key, repeated_keys
from ballotframe.plans import sqltext as q
from ballotframe.sources.schemas import CANDIDATE_COLUMNS, DISTRICT_FIELDS, LOGICAL_KEY
from ballotframe.sources.tables import read_table

TEXT_FIELDS = (
    "prefecture", "district", "name", "yomi", "lastname", "firstname", "last_kana",
    "first_kana", "party", "recommended", "status", "data_type",
)
COUNT_FIELDS = ("age", "previous", "votes")
STRICT_FIELDS = ("dist_no", "election_year")
FLAG_FIELDS = ("duplicate", "win_smd", "win_pr")

INFINITE_NUMBER = "infinite_number"
BAD_FLAG = "bad_flag"


SESSION_SETTINGS = {
    # The longest method, in bytes, that the Java virtual machine compiles. The code for a line's
    # many fields is longer, and as one method it would be interpreted, which takes half as long again.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Landed lines take some 30 bytes in a Parquet file and over ten times as much in a task that
    # sorts them. With Spark's 128 MB such a task holds millions and spills them to disk.
    "spark.sql.files.maxPartitionBytes": "16m",
    # A task keeps a file open for each election year, so rows need not be sorted by year to be written.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}


def suit_long_rows(spark: SparkSession) -> None:
    """Fit the session to many long rows from small files. Settings that it was given stay."""
    for name, value in SESSION_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _lineage(df: DataFrame) -> list[str]:
    """Columns that pass through the cleaning stages unchanged."""
    return [c for c in ("object_name", "line_no", "reason") if c in df.columns]


def _stripped(raw: DataFrame) -> DataFrame:
    """Stage 1: every raw field stripped once."""
    return raw.select(*_lineage(raw), *[strip(f).alias(f) for f in DISTRICT_FIELDS])


def _cleaned(stripped: DataFrame) -> DataFrame:
    """Stage 2: missing tokens NULLed."""
    return stripped.select(
        *_lineage(stripped),
        *[null_if_missing(f).alias(f) for f in DISTRICT_FIELDS],
    )


def _parsed(cleaned: DataFrame) -> DataFrame:
    """Stage 3: numeric text normalised and flags lower-cased, once per field."""
    numeric = (*COUNT_FIELDS, "vshare")
    keep = [f for f in DISTRICT_FIELDS if f not in numeric and f not in FLAG_FIELDS]
    return cleaned.select(
        *_lineage(cleaned),
        *keep,
        *[numeric_text_of_clean(f).alias(f) for f in numeric],
        *[F.lower(f).alias(f) for f in FLAG_FIELDS],
    )


def reject_reason() -> Column:
    """Why a raw line cannot be loaded, or NULL when it can (over the raw columns).

    Each test is one pattern on the raw value, so the check stays cheap when
    Catalyst evaluates it as a filter next to the scan.
    """
    infinite = F.lit(False)
    for f in COUNT_FIELDS:
        infinite = infinite | infinite_raw(f)
    bad_flag = F.lit(False)
    for f in FLAG_FIELDS:
        bad_flag = bad_flag | flag_invalid_raw(f)
    return F.when(infinite, F.lit(INFINITE_NUMBER)).when(bad_flag, F.lit(BAD_FLAG))


def cleaned_values(raw: DataFrame) -> DataFrame:
    """Strip every field, NULL the missing-value tokens and parse the numbers.

    Flags keep their cleaned text. Lineage columns (object_name, line_no) pass
    through when present.
    """
    cleaned = _cleaned(_stripped(raw))
    numeric = cleaned.select(
        *_lineage(cleaned),
        *[
            numeric_text_of_clean(f).alias(f) if f in (*COUNT_FIELDS, "vshare") else F.col(f)
            for f in DISTRICT_FIELDS
        ],
    )
    out = []
    for f in DISTRICT_FIELDS:
        if f in COUNT_FIELDS:
            out.append(count_of_numeric(f).alias(f))
        elif f in STRICT_FIELDS:
            out.append(strict_of_clean(f).alias(f))
        elif f == "vshare":
            out.append(decimal_of_numeric(f).alias(f))
        else:
            out.append(F.col(f))
    return numeric.select(*_lineage(numeric), *out)


def typed_with_reason(raw: DataFrame) -> DataFrame:
    """Typed candidate columns plus ``reason`` (NULL for loadable lines).

    ``raw`` holds the 21 landed text fields; lineage columns pass through.
    Each field is stripped and normalised once, in staged projections that
    Catalyst keeps apart because their results are used more than once.
    """
    suit_long_rows(raw.sparkSession)
    lineage = _lineage(raw)
    parsed = _parsed(_cleaned(_stripped(raw.withColumn("reason", reject_reason()))))
    parsed = parsed.select(*[c for c in parsed.columns if c != "reason"], "reason")
    typed = parsed.select(
        *lineage,
        *[F.col(f) for f in TEXT_FIELDS],
        *[count_of_numeric(f).alias(f) for f in COUNT_FIELDS],
        *[strict_of_clean(f).alias(f) for f in STRICT_FIELDS],
        *[flag_of_lower(F.col(f)).alias(f) for f in FLAG_FIELDS],
        decimal_of_numeric("vshare").alias("vshare"),
        "reason",
        prefecture_code("prefecture").alias("prefecture_code"),
    )
    derived = {
        "district_code": district_code(F.col("prefecture_code"), F.col("district")),
        "party_normalized": normalize_party("party"),
        "party_original": F.col("party"),
    }
    return typed.select(
        *lineage,
        *[derived.get(c, F.col(c)).alias(c) for c in CANDIDATE_COLUMNS],
        "reason",
    )


def typed_candidates(raw: DataFrame) -> DataFrame:
    """The loadable lines of ``raw`` as the 25-column candidate table (T)."""
    return typed_with_reason(raw).where(F.col("reason").isNull()).select(*CANDIDATE_COLUMNS)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """The lines of ``raw`` that the load skips, with the reason."""
    typed = typed_with_reason(raw)
    lineage = [c for c in ("object_name", "line_no") if c in raw.columns]
    return typed.where(F.col("reason").isNotNull()).select(*lineage, "reason")


# Copies with the same key and prefecture are told apart by these columns first, then by the rest.
TIE_COLUMNS = (
    "win_smd", "win_pr", "vshare", "age", "previous", "duplicate", "prefecture_code", "district", "status",
)


def dedupe_candidates(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per logical key, keeping a row with the smallest prefecture (NULL first).

    With ``columns``, most other columns are neither read nor shuffled. The columns before the last one needed in
    the order of comparison stay, so that the same row is kept whatever a report
    needs.
    """
    suit_long_rows(table.sparkSession)
    order = [*TIE_COLUMNS, *[c for c in table.columns if c not in TIE_COLUMNS]]
    if columns is not None:
        compared = [c for c in order if c not in (*LOGICAL_KEY, "prefecture")]
        last = max((compared.index(c) + 1 for c in columns), default=0)
        order = [*compared[:last], *LOGICAL_KEY, "prefecture"]
    kept = keep_first_per_key(table.select(*order), LOGICAL_KEY, ["prefecture"])
    return kept.select(*[c for c in table.columns if c in order])


def district_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed district line, repeats kept."""
    return read_table(spark, data_dir, "district_rows")


def candidate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """T: every loadable landed district line, typed."""
    return typed_candidates(district_lines(spark, data_dir))


def deduplicated_candidates(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """B: the candidate table with one row per logical key, or just ``columns`` of it beside the key."""
    return dedupe_candidates(candidate_table(spark, data_dir), columns)


# ---- registered queries -------------------------------------------------


def clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed district line with text stripped, tokens NULLed and numbers parsed."""
    return cleaned_values(district_lines(spark, data_dir))


def flags_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three yes/no fields as booleans, with ``flag_error`` for unknown spellings."""
    raw = district_lines(spark, data_dir)
    error = F.lit(False)
    for f in FLAG_FIELDS:
        error = error | flag_invalid(f)
    return raw.select(
        "object_name", "line_no", *[flag_value(f).alias(f) for f in FLAG_FIELDS],
        error.alias("flag_error"),
    )


def reject_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined district lines and why each one is skipped."""
    raw = district_lines(spark, data_dir)
    return raw.select("object_name", "line_no", reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def normalize_party_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw party labels with their standard names."""
    raw = district_lines(spark, data_dir)
    party = clean_text("party")
    return raw.select(
        "object_name", "line_no", party.alias("party"),
        normalize_party(party).alias("party_normalized"), party.alias("party_original"),
    )


def prefecture_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefecture as given (stripped) and its two-digit code."""
    raw = district_lines(spark, data_dir)
    pref = clean_text("prefecture")
    return raw.select("object_name", "line_no", pref.alias("prefecture"),
                      prefecture_code(pref).alias("prefecture_code"))


def district_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district name (stripped), its prefecture code and the derived district code."""
    raw = district_lines(spark, data_dir)
    district = clean_text("district")
    code = prefecture_code(clean_text("prefecture"))
    return raw.select(
        "object_name", "line_no", district.alias("district"), code.alias("prefecture_code"),
        district_code(code, district).alias("district_code"),
    )


def check_duplicates(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The logical keys that occur more than once in the loaded table, most repeated first."""
    repeats = repeated_keys(candidate_table(spark, data_dir), LOGICAL_KEY)
    return repeats.orderBy(
        F.desc("duplicate_count"), F.desc("election_year"),
        *[F.asc_nulls_first(c) for c in LOGICAL_KEY[1:]],
    ).limit(limit)


# ---- cross-check SQL ------------------------------------------------------

FIX_DUPLICATES_SQL = q.over_t(q.DEDUPED_TABLE_SQL)

CLEAN_VALUES_SQL = f"""
SELECT object_name, line_no, {q.clean('prefecture')} AS prefecture, {q.strict_value('dist_no')} AS dist_no,
  {', '.join(f"{q.clean(c)} AS {c}" for c in ('district', 'name', 'yomi', 'lastname', 'firstname', 'last_kana', 'first_kana'))},
  {q.count_value('age')} AS age, {q.clean('party')} AS party, {q.clean('recommended')} AS recommended,
  {q.clean('status')} AS status, {q.count_value('previous')} AS previous,
  {q.clean('duplicate')} AS duplicate, {q.clean('win_smd')} AS win_smd, {q.clean('win_pr')} AS win_pr,
  {q.count_value('votes')} AS votes, {q.share_value('vshare')} AS vshare,
  {q.clean('data_type')} AS data_type, {q.strict_value('election_year')} AS election_year
FROM district_rows
"""

FLAGS_TO_BOOLEAN_SQL = f"""
SELECT object_name, line_no, {q.flag('duplicate')} AS duplicate, {q.flag('win_smd')} AS win_smd,
  {q.flag('win_pr')} AS win_pr,
  {q.flag_bad('duplicate')} OR {q.flag_bad('win_smd')} OR {q.flag_bad('win_pr')} AS flag_error
FROM district_rows
"""

REJECT_BAD_ROWS_SQL = f"""
SELECT object_name, line_no, reason FROM (
  SELECT object_name, line_no,
    CASE WHEN {q.infinite('votes')} OR {q.infinite('age')} OR {q.infinite('previous')} THEN 'infinite_number'
         WHEN {q.flag_bad('duplicate')} OR {q.flag_bad('win_smd')} OR {q.flag_bad('win_pr')} THEN 'bad_flag'
    END AS reason
  FROM district_rows) WHERE reason IS NOT NULL
"""

NORMALIZE_PARTY_LABELS_SQL = f"""
SELECT object_name, line_no, {q.clean('party')} AS party, {q.party(q.clean('party'))} AS party_normalized,
  {q.clean('party')} AS party_original
FROM district_rows
"""

PREFECTURE_CODES_SQL = f"""
SELECT object_name, line_no, {q.clean('prefecture')} AS prefecture,
  {q.pref_code(q.clean('prefecture'))} AS prefecture_code
FROM district_rows
"""

DISTRICT_CODES_SQL = f"""
SELECT object_name, line_no, {q.clean('district')} AS district,
  {q.pref_code(q.clean('prefecture'))} AS prefecture_code,
  {q.dist_code(q.pref_code(q.clean('prefecture')), q.clean('district'))} AS district_code
FROM district_rows
"""

CHECK_DUPLICATES_SQL = q.over_t("""
SELECT election_year, district_code, name, party_normalized, votes, count(*) AS duplicate_count
FROM t GROUP BY ALL HAVING count(*) > 1
ORDER BY duplicate_count DESC, election_year DESC, district_code ASC NULLS FIRST, name ASC NULLS FIRST,
  party_normalized ASC NULLS FIRST, votes ASC NULLS FIRST
LIMIT 20
""")
