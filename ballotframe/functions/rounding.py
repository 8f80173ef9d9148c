"""Exact rounding of ratios, half away from zero.

Reports round means and percentages of integer counts. Rounding a double
quotient is order- and representation-dependent (1.005 may become 1.0), so
the quotient is rounded exactly with integer arithmetic in ``decimal(38,0)``
and only the final result becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _floor_div(n: Column, d: Column) -> Column:
    """floor(n / d) for non-negative decimal(38,0) n and positive d, exactly."""
    q = F.floor(n / d).cast(_WIDE)
    return F.when(q * d > n, q - F.lit(1)).otherwise(q)


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` must be integral. NULL when either is NULL or den is 0.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    scale = F.lit(10**places).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    q = _floor_div(F.abs(n) * scale * two + F.abs(d), two * F.abs(d))
    sign = F.signum(n) * F.signum(d)
    value = (q.cast("double") / F.lit(float(10**places))) * F.when(sign < 0, -1.0).otherwise(1.0)
    return F.when(d != 0, value + F.lit(0.0))


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """part / whole x 100, rounded half away from zero; NULL when whole is 0 or NULL."""
    return round_ratio(part.cast(_WIDE) * F.lit(100).cast(_WIDE), whole, places)


def exact_share(c: Column) -> Column:
    """A published share as the decimal it is printed as, for exact sums."""
    return c.try_cast("decimal(38,18)")


def sum_of_shares(c: Column) -> Column:
    """Aggregate: sum of the doubles in ``c``, exact unless one of them is too large to be a printed share."""
    return F.when(F.count(exact_share(c)) == F.count(c), F.sum(exact_share(c)).cast("double")).otherwise(F.sum(c))


def mean_of_shares(c: Column, places: int = 2) -> Column:
    """Aggregate: mean of the non-NULL doubles in ``c``, rounded once; exact like :func:`sum_of_shares`."""
    exact = F.round(F.sum(exact_share(c)) / F.count(c), places).cast("double")
    return F.when(F.count(exact_share(c)) == F.count(c), exact).otherwise(F.round(F.avg(c), places))


def mean_of_integers(c: Column, places: int = 1) -> Column:
    """Aggregate: mean of the non-NULL integers in ``c``, rounded exactly."""
    return round_ratio(F.sum(c), F.count(c), places)
