"""Data-quality reports on the raw and clean feeds.

Every report is an aggregation that combines map-side before it shuffles:
rows are reduced to (group, measure) summaries in each task, so a category
or an id with a large share of the feed never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelytics.functions.calendar import DAY_MICROS, week_start, year_utc
from panelytics.functions.exact import MONEY, exact, exact_mean
from panelytics.operators.quantiles import exact_median
from panelytics.operators.revisions import latest_per_key
from panelytics.plans import cleaning
from panelytics.plans.marts import FULL_TIME_CALCULATION, PACK, WAGE_VALUE_TYPE, _with_product
from panelytics.sources.schemas import PAYROLL_TIE_ORDER, PRICE_TIE_ORDER

LATE_AFTER_DAYS = 28


def price_volatility(clean_prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Spread of observed prices per year and product pack."""
    rows = _with_product(clean_prices, categories)
    stats = (rows.groupBy(F.col("price_year").alias("year"), "product", "pack_size", "unit")
             .agg(F.count(F.lit(1)).alias("n_obs"), F.avg("value").alias("mean_price"),
                  F.stddev_samp("value").alias("std_price"),
                  F.min("value").alias("min_price"), F.max("value").alias("max_price")))
    cv = F.when(F.col("std_price").isNotNull(), F.try_divide(F.col("std_price"), F.col("mean_price")))
    return stats.select("year", "product", "pack_size", "unit", "n_obs", "mean_price", "std_price",
                        cv.alias("cv"), "min_price", "max_price")


def price_outliers(clean_prices: DataFrame, factor: float = 3.0) -> DataFrame:
    """Clean observations above ``factor`` x or below 1/``factor`` of their group's exact median."""
    medians = exact_median(clean_prices, ["category_code", "price_year"], "value", "group_median")
    joined = clean_prices.join(medians, ["category_code", "price_year"])
    value, median = exact("value"), exact("group_median")
    times = F.lit(str(factor)).cast("decimal(6,3)")
    far = (value > times * median) | (times * value < median)
    return (joined.where(far)
            .select("id", "category_code", "price_year", "value", "group_median",
                    F.try_divide(F.col("value"), F.col("group_median")).alias("ratio")))


def price_series_gaps(clean_prices: DataFrame) -> DataFrame:
    """Weekly coverage of each category's series per region, with the count of missing weeks."""
    weeks = (clean_prices.select("category_code", "region_code",
                                 week_start("date_from").alias("week"))
             .distinct())
    span = (F.unix_micros(F.col("last_week")) - F.unix_micros(F.col("first_week"))) / F.lit(
        7 * DAY_MICROS)
    return (weeks.groupBy("category_code", "region_code")
            .agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"),
                 F.count(F.lit(1)).alias("weeks_observed"))
            .select("category_code", "region_code", "first_week", "last_week", "weeks_observed",
                    (F.round(span).cast("long") + 1 - F.col("weeks_observed")).alias("weeks_missing")))


def payroll_coverage(clean_payroll: DataFrame) -> DataFrame:
    """Quarters with full-time wage figures per industry code and year."""
    rows = clean_payroll.where((F.col("value_type_code") == WAGE_VALUE_TYPE)
                               & (F.col("calculation_code") == FULL_TIME_CALCULATION))
    per_quarter = (rows.groupBy("industry_branch_code", "payroll_year", "payroll_quarter")
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (per_quarter.groupBy("industry_branch_code", F.col("payroll_year").alias("year"))
            .agg(F.count(F.lit(1)).cast("int").alias("quarters_present"),
                 F.sum("_n").cast("long").alias("n_rows"))
            .withColumn("complete", F.col("quarters_present") == 4))


def late_arrival_report(prices: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Raw price rows delivered more than ``days`` days after their period ended, per year and category."""
    rows = prices.where(F.col("date_to").isNotNull())
    delay = F.unix_micros("recorded_at") - F.unix_micros("date_to")
    grouped = (rows.groupBy(year_utc("date_from").alias("year"), "category_code")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count(F.when(delay > F.lit(days * DAY_MICROS), True)).alias("late_rows"),
                    F.max(delay).alias("_max_delay")))
    whole_days = F.col("_max_delay") - F.pmod(F.col("_max_delay"), F.lit(DAY_MICROS))
    return grouped.select(
        "year", "category_code", "n_rows", "late_rows",
        (whole_days.cast("decimal(20,0)") / F.lit(DAY_MICROS).cast("decimal(12,0)"))
        .cast("long").alias("max_delay_days"))


def revision_report(prices: DataFrame) -> DataFrame:
    """Price ids delivered more than once: copies, distinct versions, first and current value."""
    columns = prices.columns
    versions = prices.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    current = F.max(F.struct(*[F.col(c) for c in ["recorded_at"] + PRICE_TIE_ORDER]))
    per_id = (versions.groupBy("id")
              .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                   F.min("recorded_at").alias("first_recorded_at"),
                   F.max("recorded_at").alias("last_recorded_at"),
                   F.min(F.struct("recorded_at", "value")).alias("_first"),
                   current.alias("_current"))
              .where(F.col("n_rows") > 1))
    first_value, current_value = F.col("_first.value"), F.col("_current.value")
    return per_id.select("id", "n_rows", "n_versions", "first_recorded_at", "last_recorded_at",
                         first_value.alias("first_value"), current_value.alias("current_value"),
                         (~first_value.eqNullSafe(current_value)).alias("value_changed"))


def price_revision_impact(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Per year and pack: the yearly mean of first-delivered values beside that of current ones.

    An id's first version is its earliest delivery (ties: smallest value, then
    the other columns, NULL lowest); its current version is the one the clean
    tables use.  Both versions pass the same validation rules and are averaged
    like the yearly prices, each in the year of its own ``date_from``, so
    ``current_price`` equals the published yearly price and ``price_change``
    is how far revisions moved it.  ``revised_ids`` counts the valid current
    rows whose value differs from the id's first-delivered value.  A
    year-pack appears when either version has a valid row there.

    One grouped ``min``/``max`` over the same struct yields both versions per
    id in a single map-side combined shuffle; the free-text note stays out of
    it (it is the last tie-breaker, so it cannot change any other column).
    """
    order = ["recorded_at"] + [c for c in PRICE_TIE_ORDER if c != "note"]
    packed = F.struct(*[F.col(c) for c in order])
    per_id = prices.groupBy("id").agg(F.min(packed).alias("_first"),
                                      F.max(packed).alias("_current"))
    changed = ~F.col("_first.value").eqNullSafe(F.col("_current.value"))

    def version(field: str, is_current: bool) -> DataFrame:
        return per_id.select("id", *[F.col(f"{field}.{c}").alias(c) for c in order],
                             F.lit(is_current).alias("_is_current"), changed.alias("_changed"))

    both = version("_first", False).unionByName(version("_current", True))
    valid = (cleaning.labelled_prices(both, categories).where(F.col("reason").isNull())
             .withColumn("price_year", year_utc("date_from")))
    rows = _with_product(valid, categories)
    current = F.col("_is_current")
    grouped = rows.groupBy(F.col("price_year").alias("year"), *PACK).agg(
        exact_mean(F.when(~current, F.col("value"))).alias("first_price"),
        exact_mean(F.when(current, F.col("value"))).alias("current_price"),
        F.count(F.when(current & F.col("_changed"), True)).alias("revised_ids"))
    return grouped.select("year", *PACK, "first_price", "current_price",
                          (F.col("current_price") - F.col("first_price")).cast(MONEY)
                          .alias("price_change"), "revised_ids")


def delivery_reconciliation(prices: DataFrame, payroll: DataFrame, categories: DataFrame, industries: DataFrame,
                            value_types: DataFrame, calculations: DataFrame) -> DataFrame:
    """What became of every delivered row, per feed and month of delivery.

    A row is a repeat (an exact copy beyond the first), superseded (not the current version
    of its id), quarantined or clean.  Copies collapse first, combined within each task;
    what is left feeds both the month totals and the choice of current versions, so the raw
    feed is read and moved once.
    """
    def account(feed: DataFrame, name: str, delivered: str, ties: list[str], label) -> DataFrame:
        def month(df: DataFrame, **counts) -> DataFrame:
            zero = {"raw_rows": F.lit(0), "distinct_rows": F.lit(0), "quarantined_rows": F.lit(0),
                    "clean_rows": F.lit(0)}
            return df.select(F.trunc(F.to_date(delivered), "month").alias("delivery_month"),
                             *[c.cast("long").alias(k) for k, c in (zero | counts).items()])

        versions = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
        current = label(latest_per_key(versions, "id", [delivered] + ties))
        valid = F.col("reason").isNull()
        rows = month(versions, raw_rows=F.col("copies"), distinct_rows=F.lit(1)).unionByName(
            month(current, quarantined_rows=(~valid), clean_rows=valid))
        totals = rows.groupBy("delivery_month").agg(
            *[F.sum(c).alias(c) for c in ("raw_rows", "distinct_rows", "quarantined_rows", "clean_rows")])
        return totals.select(
            F.lit(name).alias("feed"), "delivery_month", "raw_rows",
            (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            (F.col("distinct_rows") - F.col("quarantined_rows") - F.col("clean_rows")).alias("superseded_rows"),
            "quarantined_rows", "clean_rows")

    return account(
        prices.select(*cleaning.PRICE_COLUMNS), "prices", "recorded_at", PRICE_TIE_ORDER,
        lambda current: cleaning.labelled_prices(current, categories)).unionByName(account(
            payroll.select(*cleaning.PAYROLL_COLUMNS), "payroll", "published_at", PAYROLL_TIE_ORDER,
            lambda current: cleaning.labelled_payroll(current, industries, value_types, calculations)))
