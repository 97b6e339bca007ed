"""Exact numeric expressions.

Money and distance are stored as ``decimal(10,2)`` and reports round half away
from zero. Averages are computed as an exact decimal sum divided by a count,
because ``avg`` on a decimal rounds to a fixed scale first and can round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for null or NaN: the floating-point notion of a missing value."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def is_present(c: str | Column) -> Column:
    """Neither null nor NaN; never null itself."""
    return ~is_missing(c)


def to_fixed(c: str | Column, precision: int, scale: int) -> Column:
    """Double to ``decimal(precision, scale)``, rounding half away from zero on
    the value's shortest decimal text (1.005 gives 1.01). Values that do not
    fit, NaN and infinities become null instead of failing the job, so the
    type-limit checks can count them."""
    return _col(c).try_cast(T.DecimalType(precision, scale))


def rounded_quotient(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    ``num`` must have at most ``scale`` decimals (a sum of two-decimal values,
    or an integer) and ``den`` is a count. Decimal division in Spark keeps
    only 6 fractional digits once the operands are wide, which can round
    twice (1.00499975 -> 1.005000 -> 1.01); integer arithmetic avoids it:
    with ``N = |num| * 10^scale`` the result is ``(2N + den) div (2 den)``,
    computed from an exact remainder. Null when ``den`` is 0 or null.
    """
    big = T.DecimalType(38, 0)
    n = _col(num)
    d = _col(den).cast(big)
    whole = (F.abs(n) * F.lit(10**scale)).cast(big)
    a = (whole * F.lit(2)).cast(big) + d
    b = (d * F.lit(2)).cast(big)
    q = ((a - a % b) / b).cast(big)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, (signed / F.lit(10**scale)).cast(T.DecimalType(38, scale)))


def exact_mean(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """Rounded exact mean from a decimal sum and a count of non-null values
    (a true mean of 1.004999... gives 1.00, never 1.01). Null when the count is 0."""
    return rounded_quotient(total, count, scale)
