"""Exact money arithmetic.

Amounts arrive as doubles, but summing doubles gives answers that depend on
row order, so a total would change when data is repartitioned.  Money is
therefore summed as a fixed-point decimal and turned back into a double only
at the end.  Amounts are below 1e14, so 14 integer digits plus 6 decimals
hold any amount exactly as written; a sum of them has 24 integer digits of
headroom.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Fixed-point type of one amount: 14 integer digits, 6 decimals.
AMOUNT_DECIMAL = DecimalType(20, 6)

# Fixed-point type for re-summing totals (daily revenue, customer spend).
TOTAL_DECIMAL = DecimalType(38, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: Column | str) -> Column:
    """An amount as fixed-point decimal."""
    return _col(c).cast(AMOUNT_DECIMAL)


def money_sum(c: Column | str) -> Column:
    """Exact, order-independent sum of amounts (a decimal)."""
    return F.sum(as_money(c))


def total_sum(c: Column | str) -> Column:
    """Exact sum of totals that may themselves be large (a decimal)."""
    return F.sum(_col(c).cast(TOTAL_DECIMAL))


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a decimal value with halves away from zero.

    Spark rounds decimals half-up; apply this to decimal columns (exact
    sums), not to doubles, whose halves are rarely exact.
    """
    return F.round(_col(c), digits)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """An exact sum over a count as a double, not rounded (null on zero)."""
    return F.try_divide(to_double(numerator), to_double(denominator))


def rounded_ratio(numerator: Column | str, denominator: Column | str, digits: int, half_even: bool = False) -> Column:
    """An exact sum (not negative) over a count, rounded once; null on zero.

    Halves go up, or to the even digit.  Whether a value is a half is decided
    by the remainder of the division, so values just beside one are safe.
    """
    scaled = _col(numerator).cast("decimal(28,6)") * F.lit(10**digits).cast("decimal(5,0)")
    count = _col(denominator).cast("decimal(12,0)")
    near = F.floor(F.try_divide(scaled, count)).cast("decimal(24,0)")
    over = (near * count > scaled).cast("int")  # the quotient itself was rounded up to a whole number
    whole = near - over
    twice = (scaled - whole * count) * 2
    half_up = (whole % 2 == 1) if half_even else F.lit(True)
    up = ((twice > count) | ((twice == count) & half_up)).cast("int")
    return to_double(whole + up) / 10**digits
