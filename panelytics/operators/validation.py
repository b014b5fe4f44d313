"""Rule-based validation: every row gets the first rule it breaks, or none.

Rules are ``(reason, broken)`` pairs checked in order.  A broken-condition that
evaluates to NULL counts as not broken, so each rule states its NULL handling
explicitly.  Valid and quarantined rows are two filters of the same labelled
plan, which together partition the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_broken_rule(rules: Sequence[Rule]) -> Column:
    """The reason of the first broken rule, or NULL when all hold."""
    expr = None
    for reason, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def label_rows(df: DataFrame, rules: Sequence[Rule], column: str = "reason") -> DataFrame:
    return df.withColumn(column, first_broken_rule(rules))


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """``(valid rows without the label, invalid rows with a reason column)``."""
    labelled = label_rows(df, rules)
    valid = labelled.where(F.col("reason").isNull()).drop("reason")
    invalid = labelled.where(F.col("reason").isNotNull())
    return valid, invalid


def known_code(code: Column, known: Column) -> Column:
    """Condition for a code that joins a code list through a left join (``known`` not NULL)."""
    return code.isNotNull() & known.isNotNull()
