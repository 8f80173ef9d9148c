"""Yes/no flag parsing.

The sources write flags as 1/0 but also as 1.0, 0.0, true and false in any
case. Any other value is not guessed at: it becomes NULL and is flagged, so
the load can quarantine the row instead of storing a wrong boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotframe.functions.text import WHITESPACE_CLASS, clean_text, col_of

# Accepted spellings, compared after stripping and lower-casing.
TRUE_SPELLINGS = ("1", "1.0", "true")
FALSE_SPELLINGS = ("0", "0.0", "false")


def flag_of_lower(v: Column) -> Column:
    """True, false or NULL from cleaned, lower-cased text."""
    return F.when(v.isin(*TRUE_SPELLINGS), F.lit(True)).when(v.isin(*FALSE_SPELLINGS), F.lit(False))


def invalid_of_lower(v: Column) -> Column:
    """True when cleaned, lower-cased text is present but not an accepted spelling."""
    return F.coalesce(v.isNotNull() & ~v.isin(*TRUE_SPELLINGS, *FALSE_SPELLINGS), F.lit(False))


def flag_value(c: Column | str) -> Column:
    """True, false, or NULL for a missing or unrecognised value."""
    return flag_of_lower(F.lower(clean_text(c)))


def flag_invalid(c: Column | str) -> Column:
    """True when a present value is not one of the accepted spellings."""
    return invalid_of_lower(F.lower(clean_text(c)))


# A raw flag that is valid: an accepted spelling or a missing value, between optional white space.
VALID_RAW_FLAG = (
    f"^{WHITESPACE_CLASS}*(1|1\\.0|0|0\\.0|(?i:true)|(?i:false)|NA|nan|None)?{WHITESPACE_CLASS}*$"
)


def flag_invalid_raw(c: Column | str) -> Column:
    """``flag_invalid`` as one pattern test on the raw value, without stripping first; plain spellings skip it."""
    c = col_of(c)
    return F.coalesce(~(c.isin(*TRUE_SPELLINGS, *FALSE_SPELLINGS) | c.rlike(VALID_RAW_FLAG)), F.lit(False))
