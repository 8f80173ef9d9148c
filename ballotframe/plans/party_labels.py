"""Suggesting standard party names for raw labels outside the alias list.

Labels from the district, PR list and PR party files are counted, folded to
half width and scored against every standard name with array functions (no
join): an in-order abbreviation (立民 in 立憲民主党) scores by how much of the
name it covers, otherwise the character overlap counts. The fixed list of
standard names is the only thing compared with, so the work is linear in the
number of distinct labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.functions.lookups import PARTY_ALIAS_GROUPS, PARTY_ALIASES
from ballotframe.functions.text import clean_text, remove_all_whitespace
from ballotframe.sources.tables import read_table

# Full-width ASCII (U+FF01 to U+FF5E) and its half-width counterparts, by code point rule.
FULLWIDTH_ASCII = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
HALFWIDTH_ASCII = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F))

STANDARD_NAMES = tuple(PARTY_ALIAS_GROUPS)


def fold(c: Column) -> Column:
    """Half-width letters and digits, no white space."""
    return F.translate(remove_all_whitespace(c), FULLWIDTH_ASCII, HALFWIDTH_ASCII)


def _chars(c: Column) -> Column:
    return F.array_distinct(F.split(c, ""))


def _score(label: Column, name: Column) -> Column:
    quoted = F.transform(F.split(label, ""), lambda ch: F.concat(F.lit("\\Q"), ch, F.lit("\\E")))
    pattern = F.concat(F.lit("^.*"), F.array_join(quoted, ".*"), F.lit(".*$"))
    abbreviation = F.regexp_like(name, pattern) & (F.substring(label, 1, 1) == F.substring(name, 1, 1))
    a, b = _chars(label), _chars(name)
    overlap = F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
    cover = F.length(label) / F.length(name)
    return F.when(abbreviation, F.lit(0.5) + F.lit(0.5) * F.least(cover, F.lit(1.0))).otherwise(overlap * 0.5)


def raw_party_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned party label with its row count across the three landed tables."""
    parts = [
        read_table(spark, data_dir, t).select(clean_text("party").alias("label"))
        for t in ("district_rows", "pr_list_rows", "pr_party_rows")
    ]
    labels = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("label").isNotNull())
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def party_label_matching(spark: SparkSession, data_dir: str, min_score: float = 0.5) -> DataFrame:
    """Unmapped labels with a suggested standard name, how it was found and a score in [0, 1]."""
    labels = raw_party_labels(spark, data_dir)
    known = set(PARTY_ALIASES) | set(STANDARD_NAMES)
    unmapped = labels.where(~F.col("label").isin(*sorted(known)))
    folded = fold(F.col("label"))
    names = F.array(*[F.lit(n) for n in STANDARD_NAMES])
    aliases = F.create_map(*[F.lit(x) for kv in sorted(PARTY_ALIASES.items()) for x in kv])
    scored = unmapped.withColumn("folded", folded).withColumn(
        "best",
        F.array_max(F.transform(names, lambda n: F.struct(_score(F.col("folded"), n).alias("score"), n.alias("name")))),
    )
    exact = F.coalesce(F.try_element_at(aliases, F.col("folded")),
                       F.when(F.col("folded").isin(*STANDARD_NAMES), F.col("folded")))
    suggestion = F.coalesce(exact, F.when(F.col("best.score") >= min_score, F.col("best.name")))
    method = (
        F.when(exact.isNotNull(), F.lit("width_or_spacing"))
        .when(F.col("best.score") >= 0.5 + 1e-9, F.lit("abbreviation"))
        .when(suggestion.isNotNull(), F.lit("character_overlap"))
    )
    return scored.select(
        "label", "rows", suggestion.alias("suggested_party"), method.alias("method"),
        F.when(exact.isNotNull(), F.lit(1.0)).otherwise(F.col("best.score")).alias("score"),
    )
