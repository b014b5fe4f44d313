"""Streaming jobs over the price and payroll delivery feeds.

All jobs drain the feed with an ``availableNow`` trigger, so they can run on
a schedule (each run picks up the files delivered since the last one) or be
restarted at any point: the checkpoint folder records which files were
processed and holds the keyed state.

* :func:`ingest_price_stream` / :func:`ingest_payroll_stream` - upsert by id,
  then split the current rows into clean and quarantined tables.
* :func:`late_price_alert_stream` - one alert per (id, delivery time) for rows
  delivered more than 28 days after their period ended.
* :func:`annual_price_stream` - yearly mean prices kept current: each
  micro-batch adds its new versions to stored sums and takes away those they
  replace.
* :func:`weekly_price_stream` - weekly means of on-time rows; a week closes 30
  days after it ends and later rows go to a side output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelytics.functions.calendar import days_between, older_than, week_start, year_utc
from panelytics.functions.exact import exact, round_money
from panelytics.plans import cleaning, marts
from panelytics.sources.schemas import PAYROLL, PAYROLL_TIE_ORDER, PRICE_TIE_ORDER, PRICES
from panelytics.sources.tables import read_stored
from panelytics.streaming.upsert import feed_stream, run_upsert, use_scalable_state
from panelytics.streaming.versions import keep_sums, signed_versions

PRICE_ORDER = ["recorded_at"] + PRICE_TIE_ORDER
PAYROLL_ORDER = ["published_at"] + PAYROLL_TIE_ORDER

LATE_ALERT_DAYS = 28
WEEK_CLOSE_DAYS = 30


def ingest_price_stream(spark: SparkSession, feed_dir: str, categories: DataFrame, work_dir: str,
                        file_pattern: str | None = None,
                        max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Drain the price feed into the upsert state; return (clean, quarantined) current rows."""
    use_scalable_state(spark)
    stream = feed_stream(spark, feed_dir, PRICES, file_pattern, max_files_per_trigger)
    current = run_upsert(stream, ["id"], PRICE_ORDER, f"{work_dir}/checkpoint")
    return (cleaning.clean_prices(current, categories),
            cleaning.quarantined_prices(current, categories))


def ingest_payroll_stream(spark: SparkSession, feed_dir: str, industries: DataFrame,
                          value_types: DataFrame, calculations: DataFrame, work_dir: str,
                          file_pattern: str | None = None,
                          max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    use_scalable_state(spark)
    stream = feed_stream(spark, feed_dir, PAYROLL, file_pattern, max_files_per_trigger)
    current = run_upsert(stream, ["id"], PAYROLL_ORDER, f"{work_dir}/checkpoint")
    return (cleaning.clean_payroll(current, industries, value_types, calculations),
            cleaning.quarantined_payroll(current, industries, value_types, calculations))


ALERT_COLUMNS = ["id", "recorded_at", "category_code", "date_to", "delay_days"]


def late_price_alert_stream(spark: SparkSession, feed_dir: str, work_dir: str,
                            file_pattern: str | None = None,
                            max_files_per_trigger: int | None = None,
                            days: int = LATE_ALERT_DAYS) -> DataFrame:
    """Alerts for rows delivered more than ``days`` days after their period ended.

    Alerts are keyed by (id, delivery time), so an exact re-send - or a
    replayed micro-batch - alerts once.
    """
    use_scalable_state(spark)
    stream = feed_stream(spark, feed_dir, PRICES, file_pattern, max_files_per_trigger)
    late = stream.where(F.col("date_to").isNotNull() & older_than("recorded_at", "date_to", days))
    current = run_upsert(late, ["id", "recorded_at"], PRICE_TIE_ORDER, f"{work_dir}/checkpoint")
    return current.select("id", "recorded_at", "category_code", "date_to",
                          days_between("recorded_at", "date_to").alias("delay_days"))


# ---------------------------------------------------------------------------
# Incrementally maintained aggregates: a batch adds its new versions and takes away the old
# ones.  Rows are checked without the category list, which may change between runs; it is
# joined when the result is read.

def _valid(changes: DataFrame) -> DataFrame:
    return changes.where((F.col("value") > 0) & (F.col("date_to") >= F.col("date_from")))


def annual_price_stream(spark: SparkSession, feed_dir: str, categories: DataFrame, work_dir: str,
                        file_pattern: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Yearly mean price per product pack, kept current batch by batch; returns the latest result."""
    use_scalable_state(spark)
    result_root = f"{work_dir}/sums"

    def sums(changes: DataFrame) -> DataFrame:
        return (_valid(changes).groupBy("category_code", year_utc("date_from").alias("year"))
                .agg(F.sum(exact("value") * F.col("sign")).cast("decimal(30,6)").alias("total"),
                     F.sum("sign").alias("n")))

    stream = feed_stream(spark, feed_dir, PRICES, file_pattern, max_files_per_trigger)
    keep_sums(signed_versions(stream), sums, ["category_code", "year"], result_root, f"{work_dir}/checkpoint")
    packs = categories.select("code", F.col("name").alias("product"), F.col("price_value").alias("pack_size"),
                              F.col("price_unit").alias("unit"))
    return (read_stored(spark, result_root).join(packs, F.col("category_code") == F.col("code"))
            .groupBy("year", *marts.PACK).agg(F.sum("total").cast("decimal(30,6)").alias("total"), F.sum("n").alias("n"))
            .where(F.col("n") > 0)
            .select("year", *marts.PACK, round_money(F.col("total") / F.col("n")).alias("price")))


def _is_on_time(close_after_days: int) -> Column:
    """Whether a row was delivered before its week closed, some days after the week's end."""
    return ~older_than("recorded_at", week_start("date_from"), 7 + close_after_days)


def weekly_price_stream(spark: SparkSession, feed_dir: str, categories: DataFrame, work_dir: str,
                        file_pattern: str | None = None,
                        max_files_per_trigger: int | None = None,
                        close_after_days: int = WEEK_CLOSE_DAYS) -> DataFrame:
    """Weekly mean of on-time clean rows per category; later rows are counted and diverted.

    A row is on time when it is delivered at most ``close_after_days`` days
    after its week ends; a week is closed once that moment has passed, and
    rows arriving for a closed week are written to the ``late`` side output
    (they still count in ``late_obs``).
    """
    use_scalable_state(spark)
    result_root, late_dir = f"{work_dir}/sums", f"{work_dir}/late"
    timely = _is_on_time(close_after_days)

    def sums(changes: DataFrame) -> DataFrame:
        return (_valid(changes).groupBy("category_code", week_start("date_from").alias("week_start"))
                .agg(F.coalesce(F.sum(F.when(timely, exact("value") * F.col("sign"))), F.lit(0))
                     .cast("decimal(30,6)").alias("total"),
                     F.sum(F.when(timely, F.col("sign")).otherwise(0)).alias("n_obs"),
                     F.sum(F.when(timely, 0).otherwise(F.col("sign"))).alias("late_obs")))

    def divert(changes: DataFrame, epoch: int) -> None:
        late = changes.where((F.col("sign") > 0) & ~timely).drop("sign")
        late.write.parquet(f"{late_dir}/{epoch:012d}-{uuid.uuid4().hex[:12]}")

    stream = feed_stream(spark, feed_dir, PRICES, file_pattern, max_files_per_trigger)
    keep_sums(signed_versions(stream), sums, ["category_code", "week_start"], result_root, f"{work_dir}/checkpoint",
              on_batch=divert)
    known = categories.select(F.col("code").alias("category_code")).distinct()
    return (read_stored(spark, result_root).where(F.col("n_obs") > 0).join(known, "category_code", "left_semi")
            .select("category_code", "week_start", (F.col("total").cast("double") / F.col("n_obs")).alias("mean_value"),
                    "n_obs", "late_obs"))


def weekly_on_time(clean: DataFrame, close_after_days: int = WEEK_CLOSE_DAYS) -> DataFrame:
    """Per (category, week): mean and count of on-time rows, count of late rows; weeks with on-time rows only."""
    rows = clean.withColumn("week_start", week_start("date_from"))
    timely = _is_on_time(close_after_days)
    return (rows.groupBy("category_code", "week_start")
            .agg(F.avg(F.when(timely, F.col("value"))).alias("mean_value"),
                 F.count(F.when(timely, True)).alias("n_obs"),
                 F.count(F.when(~timely, True)).alias("late_obs"))
            .where(F.col("n_obs") > 0))

