"""Text cleaning expressions for raw election fields.

Every function takes and returns a ``Column`` so that cleaning stays inside
Spark's generated code; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts (29 of them, including
# tab, U+00A0 and the ideographic space U+3000). Spark's trim() only removes
# ASCII spaces, so the set is passed to btrim explicitly.
WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

# Exact, case-sensitive spellings that the published files use for a missing value.
MISSING_TOKENS = ("NA", "nan", "None")

# Full-width digits ０ to ９ and their ASCII counterparts, in the same order.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


# The white-space set as a Java regex character class.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(ch):04x}}}" for ch in WHITESPACE) + "]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _no_space_first(c: Column) -> Column:
    """True for text that plainly begins with no white space: with an ASCII sign or a character after U+3000."""
    return ((c >= "!") & (c < "\x7f")) | (c >= "\u3001")


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    Most values have none. Comparing their ends shows it much faster than
    looking each end up among all white-space characters.
    """
    c = col_of(c)
    return F.when(_no_space_first(c) & _no_space_first(F.substring(c, -1, 1)), c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def remove_all_whitespace(c: Column | str) -> Column:
    """Remove every Unicode white-space character, inner ones included."""
    return F.translate(col_of(c), WHITESPACE, "")


def null_if_missing(c: Column | str) -> Column:
    """NULL for empty text and the missing-value tokens; other text unchanged."""
    c = col_of(c)
    return F.when(~c.isin("", *MISSING_TOKENS), c)


def clean_text(c: Column | str) -> Column:
    """Strip, then turn empty text and missing-value tokens into NULL."""
    return null_if_missing(strip(c))


def ascii_digits(c: Column | str) -> Column:
    """Replace full-width digits by ASCII digits; text of single bytes has none and stays as it is."""
    c = col_of(c)
    return F.when(F.octet_length(c) == F.length(c), c).otherwise(F.translate(c, FULLWIDTH_DIGITS, ASCII_DIGITS))


def is_blank(c: Column | str) -> Column:
    """True when the value is empty after stripping (NULL for NULL)."""
    return strip(c) == F.lit("")
