"""Lenient number parsing for raw election fields.

There are two integer rules. Counts (``votes``, ``age``, ``previous``) may be
written as decimals or in exponent form and are truncated toward zero; codes
(``dist_no``, ``election_year``) must be plain integers. Both accept
full-width digits. A pattern guards every cast, because Spark's own casts
accept forms such as ``12d`` or ``0x1p3`` that the sources never mean as numbers.

Functions named ``*_of_clean`` expect text that ``clean_text`` has already
produced, so that a pipeline strips each field only once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotframe.functions.text import ascii_digits, clean_text, col_of, strip

# sign? digits(.digits?)? (e sign? digits)?, or a leading dot: .5
DECIMAL_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# sign? digits
INTEGER_FORM = r"^[+-]?[0-9]+$"
# inf or infinity with an optional sign, in any case
INFINITY_FORM = r"^[+-]?(?i)(inf|infinity)$"


def numeric_text_of_clean(t: Column | str) -> Column:
    """Full-width digits made ASCII and every comma removed."""
    return F.replace(ascii_digits(t), F.lit(","), F.lit(""))


def decimal_of_numeric(t: Column | str) -> Column:
    """A finite double from decimal or exponent text; NULL otherwise."""
    t = col_of(t)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_FORM) & (F.abs(d) < F.lit(float("inf"))), d)


def count_of_numeric(t: Column | str) -> Column:
    """Truncate toward zero: 45.9 -> 45, -45.9 -> -45, 1e3 -> 1000."""
    return decimal_of_numeric(t).try_cast("long")


def strict_of_clean(t: Column | str) -> Column:
    """A plain integer (sign and digits only); 7.0 and 1,000 give NULL."""
    t = ascii_digits(t)
    return F.when(t.rlike(INTEGER_FORM), t.try_cast("long"))


def infinite_of_stripped(s: Column | str) -> Column:
    """True when stripped text, commas removed, spells an infinity."""
    return F.coalesce(F.replace(col_of(s), F.lit(","), F.lit("")).rlike(INFINITY_FORM), F.lit(False))


def infinite_raw(c: Column | str) -> Column:
    """``is_infinite_text`` behind cheap guards: an infinity never begins with a digit and always contains an f."""
    c = col_of(c)
    maybe = ((c < "0") | (c >= ":")) & ((F.instr(c, "f") > 0) | (F.instr(c, "F") > 0))
    return F.coalesce(maybe & is_infinite_text(c), F.lit(False))


# Single-step forms over raw text, for use outside the load pipeline.


def numeric_text(c: Column | str) -> Column:
    return numeric_text_of_clean(clean_text(c))


def is_infinite_text(c: Column | str) -> Column:
    return infinite_of_stripped(strip(c))


def decimal_number(c: Column | str) -> Column:
    return decimal_of_numeric(numeric_text(c))


def truncated_count(c: Column | str) -> Column:
    return count_of_numeric(numeric_text(c))


def strict_integer(c: Column | str) -> Column:
    return strict_of_clean(clean_text(c))
