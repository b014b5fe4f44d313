"""A feed as it was known at the end of each release year.

Every version of an id holds from the year it was delivered until the year a
later version replaces it.  A group total at any release is then a running sum:
a version adds its value when it is delivered and takes it away when it is
superseded.  One pass over the feed gives every release, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelytics.functions.calendar import year_utc
from panelytics.functions.exact import MONEY, exact
from panelytics.operators.revisions import latest_per_key


def version_intervals(feed: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """The version of each ``key`` that closed each year of delivery, with how long it held.

    ``order_by`` begins with the delivery time and decides between versions as in
    :func:`latest_per_key`.  Adds ``released``, the year the version was delivered, and
    ``superseded``, the year in which another one closed (NULL for current versions).
    Versions replaced within the same year never close one and are absent.  A key keeps
    at most one row per year before its rows meet, however often it was delivered.
    """
    closing = latest_per_key(feed.withColumn("released", year_utc(order_by[0])), [key, "released"], order_by)
    return closing.withColumn("superseded", F.lead("released").over(Window.partitionBy(key).orderBy("released")))


def means_by_release(versions: DataFrame, keys: Sequence[str], value: str, last_release: int) -> DataFrame:
    """Exact mean of ``value`` per group, for every release in which the group has rows.

    ``versions`` carries ``released`` and ``superseded``.  Returns ``release_year``, the
    keys and ``mean`` (rounded half away from zero to 2 places), for releases up to
    ``last_release``.  The running sums go over one row per group and year of change.
    """
    changes = versions.select(*keys, F.explode(F.array(
        F.struct(F.col("released").alias("at"), exact(value).alias("change"), F.lit(1).alias("rows")),
        F.struct(F.col("superseded").alias("at"), (-exact(value)).cast("decimal(20,6)").alias("change"),
                 F.lit(-1).alias("rows")))).alias("step"))
    yearly = (changes.where(F.col("step.at").isNotNull()).groupBy(*keys, F.col("step.at").alias("at"))
              .agg(F.sum("step.change").alias("change"), F.sum("step.rows").alias("rows")))
    series = Window.partitionBy(*keys).orderBy("at")
    total = F.sum("change").over(series).cast("decimal(30,6)")
    rows = F.sum("rows").over(series)
    held = yearly.select(*keys, "at", total.alias("total"), rows.alias("n"), F.lead("at").over(series).alias("until"))
    releases = F.sequence("at", F.coalesce(F.col("until") - 1, F.lit(last_release)))
    return (held.where(F.col("n") > 0)
            .select(F.explode(releases).alias("release_year"), *keys,
                    F.round(F.col("total") / F.col("n"), 2).cast(MONEY).alias("mean")))
