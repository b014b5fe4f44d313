"""Exact grouped medians without collecting a group into one buffer.

Rows are first counted per (group, value) - a map-side combined aggregation,
so a hot group shrinks to its distinct values before any shuffle.  A running
count over those distinct values then locates the middle position(s).  Work
per group is bounded by its number of distinct values, not by its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Per group, the median of non-NULL ``value`` (mean of the two middle values for an even count)."""
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")))
    w_cum = Window.partitionBy(*keys).orderBy(F.col(value)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    ranked = (counts.withColumn("_cum", F.sum("_c").over(w_cum))
              .withColumn("_n", F.sum("_c").over(w_all)))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"))
    return middle.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).alias(out))
