"""Column expressions: text cleaning, number and flag parsing, lookups and exact rounding."""

from ballotframe.functions.flags import flag_invalid, flag_value
from ballotframe.functions.lookups import (
    PARTY_ALIASES,
    PREFECTURE_CODES,
    complete_prefecture,
    district_code,
    normalize_party,
    prefecture_code,
)
from ballotframe.functions.numbers import (
    decimal_number,
    is_infinite_text,
    strict_integer,
    truncated_count,
)
from ballotframe.functions.rounding import mean_of_integers, mean_of_shares, pct, round_ratio
from ballotframe.functions.text import WHITESPACE, clean_text, remove_all_whitespace, strip

__all__ = [
    "PARTY_ALIASES",
    "PREFECTURE_CODES",
    "WHITESPACE",
    "clean_text",
    "complete_prefecture",
    "decimal_number",
    "district_code",
    "flag_invalid",
    "flag_value",
    "is_infinite_text",
    "mean_of_integers",
    "mean_of_shares",
    "normalize_party",
    "pct",
    "prefecture_code",
    "remove_all_whitespace",
    "round_ratio",
    "strict_integer",
    "strip",
    "truncated_count",
]
