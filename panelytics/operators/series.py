"""Per-entity time series: previous and next values, declines and streaks.

"Previous year" always means the previous row present in the series, so a
gap of several years counts as one step.  Windows partition by the entity;
the only unpartitioned windows are over one-row-per-period series, which
are bounded by the number of periods, never by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str], period: str):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(F.col(period))


def with_previous(df: DataFrame, keys: Sequence[str], period: str,
                  values: dict[str, str]) -> DataFrame:
    """Add ``values[out] = lag(src)`` within each entity ordered by ``period``."""
    w = _window(keys, period)
    for out, src in values.items():
        df = df.withColumn(out, F.lag(F.col(src)).over(w))
    return df


def with_next(df: DataFrame, keys: Sequence[str], period: str,
              values: dict[str, str]) -> DataFrame:
    """Add ``values[out] = lead(src)`` within each entity ordered by ``period``."""
    w = _window(keys, period)
    for out, src in values.items():
        df = df.withColumn(out, F.lead(F.col(src)).over(w))
    return df


def period_steps(df: DataFrame, period: str) -> DataFrame:
    """Each distinct non-NULL ``period`` of ``df`` with the one before it as ``prev_<period>``.

    The first period gets NULL.  The window is unpartitioned, but it runs over
    one row per period, so it is bounded by the number of periods.
    """
    periods = df.select(period).where(F.col(period).isNotNull()).distinct()
    return periods.withColumn(f"prev_{period}", F.lag(period).over(Window.orderBy(period)))


def decline_streaks(df: DataFrame, key: str, period: str, value: str) -> DataFrame:
    """Per entity: longest run of consecutive declines, end year of the latest longest run, total declines.

    A decline is a row whose value is strictly below the previous row's.  Runs
    are numbered by the running count of non-decline rows (gaps-and-islands),
    so the whole computation is two windows and two aggregations.
    """
    w = _window([key], period)
    marked = (df.withColumn("_prev", F.lag(value).over(w))
              .withColumn("_decline", F.coalesce(F.col(value) < F.col("_prev"), F.lit(False)))
              .withColumn("_island", F.sum(F.when(F.col("_decline"), 0).otherwise(1)).over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    runs = (marked.where("_decline")
            .groupBy(key, "_island")
            .agg(F.count(F.lit(1)).cast("int").alias("run"), F.max(period).alias("run_end")))
    return (runs.groupBy(key)
            .agg(F.max(F.struct("run", "run_end")).alias("_best"),
                 F.sum("run").cast("long").alias("decline_years"))
            .select(key, F.col("_best.run").alias("longest_streak"),
                    F.col("_best.run_end").cast("int").alias("streak_end_year"), "decline_years"))


def linear_trend(df: DataFrame, keys: Sequence[str], x: str, y: str, min_points: int = 3) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per entity, with ``r2``.

    ``x`` and ``y`` are centred on the entity's means (window averages, so
    NULL keys form their own entity), then one aggregation collects the
    centred sums of squares and products; the fit is closed form.  Centring
    keeps the arithmetic well conditioned for calendar years.  ``r2`` is NULL
    when ``y`` is constant.  Entities with fewer than ``min_points`` points
    are dropped.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    w = Window.partitionBy(*keys)
    centred = (df.where(xs.isNotNull() & ys.isNotNull())
               .withColumn("_mx", F.avg(xs).over(w)).withColumn("_my", F.avg(ys).over(w))
               .withColumn("_dx", xs - F.col("_mx")).withColumn("_dy", ys - F.col("_my")))
    moments = centred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.first("_mx").alias("_mx"), F.first("_my").alias("_my"),
        F.max(F.col(x)).alias("last_x"), (F.min(ys) < F.max(ys)).alias("_varies"),
        F.sum(F.col("_dx") * F.col("_dx")).alias("_sxx"),
        F.sum(F.col("_dx") * F.col("_dy")).alias("_sxy"),
        F.sum(F.col("_dy") * F.col("_dy")).alias("_syy"))
    return (moments.where(F.col("n") >= min_points)
            .withColumn("slope", F.try_divide(F.col("_sxy"), F.col("_sxx")))
            .withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
            .withColumn("r2", F.when(F.col("_varies"), F.col("slope") * F.col("_sxy") / F.col("_syy"))))


def prefix_trend(df: DataFrame, keys: Sequence[str], x: str, y: str, min_points: int = 3) -> DataFrame:
    """For every row, the least-squares line through the entity's earlier rows, read at the row's ``x``.

    Adds ``trend`` (the line's value) and ``latest`` (``y`` of the row before).  Rows with
    fewer than ``min_points`` earlier ones are dropped.  ``x`` is an integer and ``y`` a
    decimal with 2 places; rows without either are ignored.  The sums that define each
    line are running sums over the rows before, so no line is fitted anew, and ``x``
    counts from the entity's first row, which keeps the sums small and exact.
    """
    ordered = _window(keys, x)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow - 1)
    step = F.col("_step")
    sums = {"_n": F.count(step), "_sx": F.sum(step), "_sxx": F.sum(step * step), "_sy": F.sum(y),
            "_sxy": F.sum(step * F.col(y))}
    points = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
              .withColumn("_step", (F.col(x) - F.first(x).over(ordered)).cast("decimal(6,0)")))
    known = points.select("*", *[s.over(earlier).alias(name) for name, s in sums.items()],
                          F.lag(y).over(ordered).alias("latest")).where(F.col("_n") >= min_points)
    n, sx, sxx = (F.col(c).cast("decimal(9,0)") for c in ("_n", "_sx", "_sxx"))
    spread = n * sxx - sx * sx
    slope = F.try_divide((n * F.col("_sxy") - sx * F.col("_sy")).cast("double"), spread.cast("double"))
    centre = F.try_divide(sx, n).cast("double")
    trend = F.col("_sy").cast("double") / n.cast("double") + slope * (step.cast("double") - centre)
    return known.withColumn("trend", trend).drop("_step", *sums)
