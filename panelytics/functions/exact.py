"""Exact decimal arithmetic for money and counts.

Statistics offices publish means rounded half away from zero.  Doing that on
doubles is wrong in the last cent (1.005 is stored as 1.00499...), so every
mean here is computed on decimals: each value is taken as the decimal it
prints as, summed exactly, divided with 16 fractional digits and only then
rounded.  Ratios that are reported unrounded are quotients of doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reported money and rounded means.
MONEY = T.DecimalType(18, 2)
# Exact image of a measured double (values are published with at most 6 places).
EXACT = T.DecimalType(20, 6)


def hundred() -> Column:
    """100 as a 3-digit decimal, so percentages keep 15 fractional digits before rounding."""
    return F.lit(100).cast(T.DecimalType(3, 0))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column) -> Column:
    """The value as an exact decimal."""
    return col(c).cast(EXACT)


def exact_mean(c: str | Column, places: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half away from zero.

    ``sum / count`` on decimals keeps 16 fractional digits before rounding,
    which cannot move a result across a rounding boundary for any realistic
    group size.  Spark combines the partial sums map-side, so hot groups are
    summed in parallel.
    """
    value = exact(c)
    return F.round(F.try_divide(F.sum(value), F.count(value)), places).cast(MONEY)


def round_money(c: str | Column, places: int = 2) -> Column:
    """Round a decimal expression half away from zero to ``places`` and type it as money."""
    return F.round(col(c), places).cast(MONEY)


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double; NULL when either side is NULL or ``b`` is 0."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def pct_change(current: str | Column, previous: str | Column, places: int = 2) -> Column:
    """Exact ``(current - previous) / previous * 100`` rounded half away from zero.

    NULL when ``previous`` is NULL or 0.
    """
    cur, prev = col(current).cast(MONEY), col(previous).cast(MONEY)
    return F.round(F.try_divide(cur - prev, prev) * hundred(), places).cast(MONEY)


def whole_units(budget: str | Column, price: str | Column) -> Column:
    """Whole packs a budget buys: ``floor(budget / price)`` on decimals; NULL if price is 0."""
    return F.floor(F.try_divide(col(budget).cast(MONEY), col(price).cast(MONEY))).cast("long")


def decimal_lit(value: str | float | Decimal) -> Column:
    """A decimal literal with exactly the digits written (``"1.1"`` is 11/10, not a double)."""
    d = Decimal(str(value))
    digits = len(d.as_tuple().digits)
    places = max(-d.as_tuple().exponent, 0)
    return F.lit(str(d)).cast(T.DecimalType(max(digits, places + 1), places))
