"""Keep the stored wage-price mart current as new and revised rows are delivered.

Each run reads the rows delivered since the marks of the last committed run
(``recorded_at`` for prices, ``published_at`` for payroll) up to a run end,
finds the years they touch - including the years of earlier versions of the
same ids, so a revision that moves an observation to another year refreshes
both - and rebuilds the mart only for those years from everything delivered
so far.  Only these years are written; a year that revisions have emptied
disappears.  They and the new marks are published together, so a run that stops
midway leaves the previous mart and marks in place and the next run simply redoes
the work: nothing is counted twice.  A run without new rows writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelytics.functions.calendar import year_utc
from panelytics.plans import cleaning, marts
from panelytics.sources.tables import latest_commit, read_partitions, write_partitions


def _mark(value: str | None) -> int | None:
    return int(value) if value and value != "None" else None


def _marks(prices: int | None, payroll: int | None) -> dict[str, str]:
    """Marks to store; a feed that has delivered nothing yet has none."""
    return {k: str(v) for k, v in (("prices", prices), ("payroll", payroll)) if v is not None}


def _window(df: DataFrame, column: str, after: int | None, upto: int | None) -> DataFrame:
    """Rows delivered in (after, upto], in epoch microseconds; the reader skips files outside."""
    t = F.col(column)
    cond = F.lit(True)
    if after is not None:
        cond = cond & (t > F.timestamp_micros(F.lit(after)))
    if upto is not None:
        cond = cond & (t <= F.timestamp_micros(F.lit(upto)))
    return df.where(cond)


def _delivered(feed: DataFrame, stamp: str, upto: int | None) -> DataFrame:
    """All versions delivered up to ``upto``; rows without an id have none."""
    return _window(feed, stamp, None, upto).where("id IS NOT NULL")


def _latest(feed: DataFrame, stamp: str, after: int | None) -> int | None:
    """Time of the newest delivery; earlier ones are read only if nothing came after ``after``."""
    newest = F.max(F.unix_micros(stamp))
    return _window(feed, stamp, after, None).agg(newest).first()[0] or feed.agg(newest).first()[0]


def _touched(feed: DataFrame, stamp: str, year: F.Column, after: int | None,
             upto: int | None) -> set[int]:
    """Years of rows delivered in (after, upto] and of all versions of their ids delivered earlier.

    Earlier rows are matched by id only in years without any new row, as the other years are known to be touched.
    """
    new = _window(feed, stamp, after, upto).where("id IS NOT NULL").select("id", year.alias("year"))
    found = {r["year"] for r in new.select("year").distinct().collect()}  # bounded by the calendar
    touched = found - {None}
    if after is not None and found:
        earlier = (_delivered(feed, stamp, after).select("id", year.alias("year"))
                   .where(F.col("year").isNotNull() & ~F.col("year").isin(sorted(touched))))
        touched |= {r["year"] for r in earlier.join(new.select("id"), "id", "left_semi")
                    .select("year").distinct().collect()}
    return touched


def refresh_mart(spark: SparkSession, prices: DataFrame, payroll: DataFrame,
                 categories: DataFrame, industries: DataFrame, value_types: DataFrame,
                 calculations: DataFrame, table_root: str,
                 prices_upto: int | None = None, payroll_upto: int | None = None) -> dict:
    """Run one refresh; returns the new marks and the years rebuilt.

    ``*_upto`` bound the delivery times read by this run, in epoch
    microseconds (``None`` reads all delivered rows).  The first run rebuilds
    every year.
    """
    commit = latest_commit(spark, table_root)
    marks = commit["marks"] if commit else {}
    p_after, w_after = _mark(marks.get("prices")), _mark(marks.get("payroll"))
    price_year = year_utc("date_from")
    wage_year = F.col("payroll_year")

    p_hi = prices_upto if prices_upto is not None else _latest(prices, "recorded_at", p_after)
    w_hi = payroll_upto if payroll_upto is not None else _latest(payroll, "published_at", w_after)
    if p_after is not None and p_hi is not None and p_hi < p_after:
        p_hi = p_after
    if w_after is not None and w_hi is not None and w_hi < w_after:
        w_hi = w_after

    years = sorted(_touched(prices, "recorded_at", price_year, p_after, p_hi)
                   | _touched(payroll, "published_at", wage_year, w_after, w_hi))

    if commit is not None and not years and (p_hi, w_hi) == (p_after, w_after):
        return {"years": [], "prices": p_hi, "payroll": w_hi}

    year_df = spark.createDataFrame([(y,) for y in years], "year int")
    cur_prices = cleaning.current_prices(_delivered(prices, "recorded_at", p_hi), with_note=False)
    clean_p = (cleaning.clean_prices(cur_prices, categories)
               .join(F.broadcast(year_df.withColumnRenamed("year", "price_year")), "price_year",
                     "left_semi"))
    cur_payroll = cleaning.current_payroll(_delivered(payroll, "published_at", w_hi))
    clean_w = (cleaning.clean_payroll(cur_payroll, industries, value_types, calculations)
               .join(F.broadcast(year_df.withColumnRenamed("year", "payroll_year")),
                     "payroll_year", "left_semi"))
    fresh = marts.wage_price_mart(marts.annual_wages(clean_w, industries),
                                  marts.annual_prices(clean_p, categories))
    write_partitions(fresh, table_root, "year", years, marks=_marks(p_hi, w_hi))
    return {"years": years, "prices": p_hi, "payroll": w_hi}


def read_mart(spark: SparkSession, table_root: str) -> DataFrame:
    """The mart as the latest committed run left it."""
    return read_partitions(spark, table_root, "year")


def delivery_cuts(prices: DataFrame, payroll: DataFrame, runs: int) -> list[tuple]:
    """``runs`` increasing (prices_upto, payroll_upto) pairs splitting both feeds by delivery time.

    Cut points are approximate quantiles of the delivery times (epoch
    microseconds), so the runs carry similar volumes; the last pair reads to
    the end of both feeds.
    """
    probs = [i / runs for i in range(1, runs)]
    p_cuts = prices.select(F.unix_micros("recorded_at").alias("t")).approxQuantile("t", probs, 0.001)
    w_cuts = payroll.select(F.unix_micros("published_at").alias("t")).approxQuantile("t", probs, 0.001)
    return [(int(p), int(w)) for p, w in zip(p_cuts, w_cuts)] + [(None, None)]
