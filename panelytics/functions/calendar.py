"""Calendar helpers; all jobs run with the session time zone pinned to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_utc(ts: str | Column) -> Column:
    """Calendar year of a timestamp (UTC session time zone)."""
    return F.year(F.col(ts) if isinstance(ts, str) else ts).cast("int")


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 of the ISO week containing ``ts``."""
    return F.date_trunc("week", F.col(ts) if isinstance(ts, str) else ts)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (microsecond exact)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    micros = F.unix_micros(a) - F.unix_micros(b)
    whole = micros - F.pmod(micros, F.lit(DAY_MICROS))
    return (whole.cast("decimal(20,0)") / F.lit(DAY_MICROS).cast("decimal(12,0)")).cast("long")


DAY_MICROS = 86_400_000_000


def older_than(later: str | Column, earlier: str | Column, days: int) -> Column:
    """True when ``later - earlier`` exceeds ``days`` whole days (strictly)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) > F.lit(days * DAY_MICROS)
