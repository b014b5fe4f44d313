"""Keep one current version per key of a feed with revisions and re-sends.

The current version of a key is the row with the latest delivery time; rows
delivered at the same moment are ordered by a list of tie columns, larger
first, NULL lowest.  Exact re-sends are identical rows, so they collapse.

This is one grouped ``max`` over a struct whose field order is the priority
order.  Spark compares structs field by field with NULL lowest, which is the
required rule, and it aggregates map-side before the shuffle, so a key (or a
storm of identical re-sends) holding a large share of the feed is reduced in
every task before it reaches one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: list[str]) -> DataFrame:
    """One row per ``key``: the row that is largest by ``order_by`` (NULL lowest).

    ``key`` is a column name or a list of them.  All columns are copied
    unchanged and keep their original order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in list(order_by) + others])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in df.columns])
