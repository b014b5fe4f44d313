"""Aggregates over pairs of doubles that stay defined on constant input.

Spark's ``corr`` divides by the spread of its inputs and, with ANSI
arithmetic on, fails when either input is constant within a group.  These
build the same statistics from population moments (each a mergeable
aggregate, combined map-side) and return NULL where a spread is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str | Column, y: str | Column) -> Column:
    """Aggregate: Pearson correlation of ``x`` and ``y``; NULL when either is constant."""
    spread = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.try_divide(F.covar_pop(x, y), F.when(spread > 0, spread))


def ls_slope(y: str | Column, x: str | Column) -> Column:
    """Aggregate: least-squares slope of ``y`` on ``x``; NULL when ``x`` is constant."""
    vx = F.var_pop(x)
    return F.try_divide(F.covar_pop(x, y), F.when(vx > 0, vx))
