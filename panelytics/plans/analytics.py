"""Further analyses of prices, wages and macro data.

Price-side analyses start from the clean price table and aggregate with
map-side combining before any shuffle; everything downstream of an
aggregate is bounded by categories x years (or weeks), so windows over those
aggregates stay small whatever the feed volume.  Approximate statistics use
Spark's mergeable sketches (HyperLogLog++, Greenwald-Khanna) so a hot group
is summarised in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelytics.functions.calendar import week_start
from panelytics.functions.exact import MONEY, exact, exact_mean, ratio, whole_units
from panelytics.functions.moments import pearson
from panelytics.operators.clustering import kmeans
from panelytics.operators.series import decline_streaks, linear_trend, prefix_trend, with_previous
from panelytics.plans.marts import (FULL_TIME_CALCULATION, HEADCOUNT_VALUE_TYPE, PACK, WAGE_VALUE_TYPE,
                                    _with_product, regional_annual_wages)

WEEK_SECONDS = 7 * 86_400

# Default food basket: category code -> packs (bread 4, milk 8, sugar 1).
DEFAULT_BASKET = {114201: 4, 114401: 8, 111801: 1}

# Name fragments searched by default.
DEFAULT_NAME_PATTERNS = ["Chléb", "mléko"]


def rolling_price_mean(clean_prices: DataFrame, weeks: int = 4) -> DataFrame:
    """Trailing mean over the last ``weeks`` calendar weeks of each category's weekly mean."""
    weekly = (clean_prices.groupBy("category_code", week_start("date_from").alias("week_start"))
              .agg(F.avg("value").alias("weekly_mean")))
    w = (Window.partitionBy("category_code").orderBy(F.unix_seconds("week_start"))
         .rangeBetween(-(weeks - 1) * WEEK_SECONDS, 0))
    return weekly.select("category_code", "week_start", "weekly_mean",
                         F.avg("weekly_mean").over(w).alias("rolling_mean"),
                         F.count("weekly_mean").over(w).cast("int").alias("weeks_in_window"))


def food_price_index(annual_prices: DataFrame) -> DataFrame:
    """Geometric-mean index of product price relatives against the first price year (= 100)."""
    # With the price, this reads the same columns as the rest, so that the yearly means are computed once.
    first = annual_prices.agg(F.min(F.struct("year", "price"))["year"].alias("_base_year"))
    base = (annual_prices.join(F.broadcast(first), F.col("year") == F.col("_base_year"))
            .select("product", "pack_size", "unit", F.col("price").alias("_base_price")))
    keys = (F.col("t.product").eqNullSafe(F.col("b.product"))
            & F.col("t.pack_size").eqNullSafe(F.col("b.pack_size"))
            & F.col("t.unit").eqNullSafe(F.col("b.unit")))
    paired = (annual_prices.alias("t").join(base.alias("b"), keys)
              .where((F.col("t.price") > 0) & (F.col("_base_price") > 0)))
    log_rel = F.log(F.col("t.price").cast("double") / F.col("_base_price").cast("double"))
    return (paired.groupBy(F.col("t.year").alias("year"))
            .agg((F.lit(100.0) * F.exp(F.avg(log_rel))).alias("price_index"),
                 F.count(F.lit(1)).alias("n_products")))


def seasonal_price_profile(clean_prices: DataFrame) -> DataFrame:
    """Mean over years of each month's mean price relative to its year's mean of monthly means."""
    monthly = (clean_prices.groupBy("category_code", "price_year",
                                    F.month("date_from").alias("month"))
               .agg(F.avg("value").alias("_monthly")))
    w = Window.partitionBy("category_code", "price_year")
    relative = monthly.withColumn("_rel", F.col("_monthly") / F.avg("_monthly").over(w))
    return (relative.groupBy("category_code", F.col("month").cast("int").alias("month"))
            .agg(F.avg("_rel").alias("seasonal_factor"), F.count("_rel").alias("n_years")))


def regional_seasonal_profile(clean_prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Per region, product pack and calendar month: mean over years of monthly mean / yearly mean.

    The yearly mean is the mean of the monthly means.  National rows (NULL region)
    and packs without a unit are series of their own.
    """
    series = ["region_code", *PACK]
    monthly = (_with_product(clean_prices, categories)
               .groupBy(*series, "price_year", F.month("date_from").alias("month"))
               .agg(F.avg("value").alias("_monthly")))
    yearly = F.avg("_monthly").over(Window.partitionBy(*series, "price_year"))
    return (monthly.withColumn("_relative", F.col("_monthly") / yearly)
            .groupBy(*series, "month")
            .agg(F.avg("_relative").alias("seasonal_factor"), F.count(F.lit(1)).alias("n_years")))


def approx_price_quantiles(clean_prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per category and year (rank error about 1 / accuracy)."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (clean_prices.groupBy("category_code", "price_year")
            .agg(F.count(F.lit(1)).alias("n_obs"), q.alias("_q"))
            .select("category_code", "price_year", "n_obs", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def approx_distinct_regions(clean_prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct regions per category and year, with exact row counts."""
    return (clean_prices.groupBy("category_code", "price_year")
            .agg(F.approx_count_distinct("region_code", rsd).alias("regions"),
                 F.count(F.lit(1)).alias("n_obs")))


def approx_wage_median(clean_payroll: DataFrame, industries: DataFrame,
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate median wage per year and industry beside the exact unrounded mean."""
    names = industries.select("code", F.col("name").alias("industry"))
    rows = (clean_payroll.where((F.col("value_type_code") == WAGE_VALUE_TYPE)
                                & (F.col("calculation_code") == FULL_TIME_CALCULATION))
            .join(names, F.col("industry_branch_code") == F.col("code")))
    v = exact("value")
    return (rows.groupBy(F.col("payroll_year").alias("year"), "industry")
            .agg(F.count("value").alias("n_obs"),
                 F.try_divide(F.sum(v), F.count(v)).cast("double").alias("mean_wage"),
                 F.percentile_approx("value", 0.5, accuracy).alias("median_wage")))


def gdp_wage_correlation(alignment: DataFrame, min_years: int = 3) -> DataFrame:
    """Pearson correlation over years of GDP growth with price and wage growth, per lag; always four rows."""
    parts = []
    for measure in ("price", "wage"):
        x, y = F.col("gdp_ratio"), F.col(f"{measure}_ratio")
        both = alignment.where(x.isNotNull() & y.isNotNull())
        parts.append(both.groupBy("response_lag").agg(
            F.lit(measure).alias("measure"),
            F.count(F.lit(1)).alias("n_years"),
            pearson(x, y).alias("_r")))
    found = parts[0].unionByName(parts[1])
    pairs = alignment.sparkSession.createDataFrame(
        [(m, lag) for m in ("price", "wage") for lag in (0, 1)], "measure string, response_lag int")
    out = (pairs.join(found, ["measure", "response_lag"], "left")
           .withColumn("n_years", F.coalesce("n_years", F.lit(0))))
    return out.select("measure", F.col("response_lag").cast("int").alias("response_lag"),
                      "n_years", F.when(F.col("n_years") >= min_years, F.col("_r"))
                      .alias("correlation"))


def _forecast(fitted: DataFrame, keys: list[str]) -> DataFrame:
    year = (F.col("last_x") + 1).cast("int")
    return fitted.select(*keys, F.col("n").alias("n_years"), "slope",
                         year.alias("forecast_year"),
                         (F.col("intercept") + F.col("slope") * year).alias("forecast"), "r2")


def price_trend_forecast(annual_prices: DataFrame, min_years: int = 3) -> DataFrame:
    keys = ["product", "pack_size", "unit"]
    return _forecast(linear_trend(annual_prices, keys, "year", "price", min_years), keys)


def wage_trend_forecast(annual_wages: DataFrame, min_years: int = 3) -> DataFrame:
    return _forecast(linear_trend(annual_wages, ["industry"], "year", "wage", min_years),
                     ["industry"])


def forecast_backtest(annual_prices: DataFrame, annual_wages: DataFrame, min_years: int = 3) -> DataFrame:
    """Mean error of the trend forecast on past years, beside that of repeating the last known value.

    Every year of a series with ``min_years`` earlier ones is a test: the trend through all
    earlier years and the latest earlier value are compared with what came.  One row per
    pack and per industry with a test.
    """
    def errors(series: DataFrame, keys: list[str], value: str) -> DataFrame:
        tests = prefix_trend(series, keys, "year", value, min_years)
        trend = F.avg(F.abs(F.col("trend") - F.col(value).cast("double")))
        naive = F.avg(F.abs(F.col("latest") - F.col(value)).cast("double"))
        return tests.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_tests"), F.round(trend, 6).alias("trend_error"),
                                        F.round(naive, 6).alias("naive_error"))

    scores = ["n_tests", "trend_error", "naive_error"]
    prices = errors(annual_prices, PACK, "price").select(
        F.lit("price").alias("measure"), F.col("product").alias("series"), "pack_size", "unit", *scores)
    wages = errors(annual_wages, ["industry"], "wage").select(
        F.lit("wage").alias("measure"), F.col("industry").alias("series"),
        F.lit(None).cast("double").alias("pack_size"), F.lit(None).cast("string").alias("unit"), *scores)
    return prices.unionByName(wages)


def product_growth_clusters(product_means: DataFrame, k: int = 3) -> DataFrame:
    """Products clustered on (mean ratio, spread of ratios), products with 2+ ratios."""
    points = (product_means.where(F.col("n_ratios") >= 2)
              .select("product", "mean_ratio", "std_ratio"))
    clustered = kmeans(points, "product", ["mean_ratio", "std_ratio"], k=k)
    return clustered.select("product", "mean_ratio", "std_ratio",
                            F.col("cluster").cast("int").alias("cluster"),
                            F.col("centre_mean_ratio").alias("centre_mean"),
                            F.col("centre_std_ratio").alias("centre_std"))


def industry_wage_clusters(annual_wages: DataFrame, k: int = 3) -> DataFrame:
    """Industries clustered on wage path: mean yearly growth factor, its spread, relative level.

    The relative level is the industry's mean of wage / cross-industry mean
    wage of the year, so the clusters separate high- and low-paying branches
    as well as fast and steady growers.
    """
    year_mean = Window.partitionBy("year")
    rel = annual_wages.withColumn("_rel", ratio("wage", F.avg(F.col("wage").cast("double"))
                                                .over(year_mean)))
    steps = with_previous(rel, ["industry"], "year", {"_prev": "wage"}).withColumn(
        "_ratio", ratio("wage", "_prev"))
    features = (steps.groupBy("industry")
                .agg(F.avg("_ratio").alias("mean_growth"), F.stddev_pop("_ratio").alias("std_growth"),
                     F.avg("_rel").alias("relative_level"), F.count("_ratio").alias("_n"))
                .where(F.col("_n") >= 2).drop("_n"))
    clustered = kmeans(features, "industry", ["mean_growth", "std_growth", "relative_level"], k=k)
    return clustered.select("industry", "mean_growth", "std_growth", "relative_level",
                            F.col("cluster").cast("int").alias("cluster"),
                            "centre_mean_growth", "centre_std_growth", "centre_relative_level")


def regional_purchasing_power(clean_payroll: DataFrame, regional_prices: DataFrame) -> DataFrame:
    """Whole packs a region's mean full-time wage buys at the region's mean price, per year."""
    wages = regional_annual_wages(clean_payroll)
    prices = regional_prices.where(F.col("region_code").isNotNull())
    return (prices.join(wages, ["year", "region_code"])
            .select("year", "region_code", "product", "pack_size", "unit", "wage", "price",
                    whole_units("wage", "price").alias("units")))


def headcount_weighted_wages(clean_payroll: DataFrame, industries: DataFrame,
                             annual_wages: DataFrame) -> DataFrame:
    """Head-count weighted yearly industry wage beside the unweighted mean."""
    names = industries.select("code", F.col("name").alias("industry"))
    rows = (clean_payroll.where(F.col("calculation_code") == FULL_TIME_CALCULATION)
            .join(names, F.col("industry_branch_code") == F.col("code")))
    cells = (rows.groupBy("industry", "payroll_year", "payroll_quarter", "region_code")
             .agg(F.avg(F.when(F.col("value_type_code") == WAGE_VALUE_TYPE, F.col("value")))
                  .alias("_wage"),
                  F.avg(F.when(F.col("value_type_code") == HEADCOUNT_VALUE_TYPE, F.col("value")))
                  .alias("_weight"))
             .where(F.col("_wage").isNotNull() & (F.col("_weight") > 0)))
    weighted = (cells.groupBy(F.col("payroll_year").alias("year"), "industry")
                .agg((F.sum(F.col("_weight") * F.col("_wage")) / F.sum("_weight"))
                     .alias("weighted_wage"),
                     F.count(F.lit(1)).alias("n_cells")))
    return (weighted.join(annual_wages, ["year", "industry"], "left")
            .select("year", "industry", "weighted_wage",
                    F.col("wage").alias("unweighted_wage"), "n_cells"))


def food_basket_cost(clean_prices: DataFrame, annual_wages: DataFrame,
                     basket: dict[int, int] | None = None) -> DataFrame:
    """Yearly cost of a fixed basket of packs and its share of the mean full-time wage."""
    basket = DEFAULT_BASKET if basket is None else basket
    spark = clean_prices.sparkSession
    packs = spark.createDataFrame([(int(c), int(n)) for c, n in basket.items()],
                                  "category_code long, packs int")
    prices = (clean_prices.join(F.broadcast(packs), "category_code")
              .groupBy("price_year", "category_code", "packs")
              .agg(exact_mean("value").alias("price")))
    cost = (prices.groupBy(F.col("price_year").alias("year"))
            .agg(F.sum(F.col("price") * F.col("packs").cast("decimal(10,0)")).cast(MONEY)
                 .alias("cost"),
                 F.count(F.lit(1)).alias("_codes"))
            .where(F.col("_codes") == len(basket)))
    mean_wage = (annual_wages.groupBy("year").agg(exact_mean("wage").alias("mean_wage")))
    return (cost.join(mean_wage, "year", "left")
            .select("year", "cost", "mean_wage", ratio("cost", "mean_wage").alias("wage_share")))


def industry_wage_ranking(annual_wages: DataFrame) -> DataFrame:
    by_year = Window.partitionBy("year")
    return annual_wages.select(
        "year", "industry", "wage",
        F.rank().over(by_year.orderBy(F.col("wage").desc())).cast("int").alias("wage_rank"),
        ratio("wage", F.max("wage").over(by_year)).alias("share_of_top"))


def product_name_search(categories: DataFrame, clean_prices: DataFrame,
                        patterns: list[str] | None = None) -> DataFrame:
    """Categories whose lower-cased name contains a lower-cased pattern, with clean row counts."""
    patterns = DEFAULT_NAME_PATTERNS if patterns is None else patterns
    match = None
    for p in patterns:
        cond = F.lower(F.col("name")).contains(p.lower())
        match = cond if match is None else (match | cond)
    found = categories.where(match).select("code", "name")
    counts = (clean_prices.join(F.broadcast(found.select(F.col("code").alias("category_code"))),
                                "category_code")
              .groupBy("category_code").agg(F.count(F.lit(1)).alias("n_obs")))
    return (found.join(counts, found["code"] == counts["category_code"], "left")
            .select("code", "name", F.coalesce(F.col("n_obs"), F.lit(0)).cast("long").alias("n_obs")))


def compound_price_growth(annual_prices: DataFrame) -> DataFrame:
    """Compound yearly growth rate of each pack's price between its first and last year."""
    ends = (annual_prices.groupBy("product", "pack_size", "unit")
            .agg(F.min(F.struct("year", "price")).alias("_first"),
                 F.max(F.struct("year", "price")).alias("_last"),
                 F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2))
    span = F.col("_last.year") - F.col("_first.year")
    growth = F.when(F.col("_first.price") > 0,
                    F.pow(F.col("_last.price").cast("double") / F.col("_first.price").cast("double"),
                          F.lit(1.0) / span) - F.lit(1.0))
    return ends.select("product", "pack_size", "unit",
                       F.col("_first.year").alias("first_year"),
                       F.col("_last.year").alias("last_year"),
                       F.col("_first.price").alias("first_price"),
                       F.col("_last.price").alias("last_price"), growth.alias("cagr"))


def wage_decline_streaks(annual_wages: DataFrame) -> DataFrame:
    return decline_streaks(annual_wages, "industry", "year", "wage")


def wage_gap_to_average(annual_wages: DataFrame) -> DataFrame:
    means = annual_wages.groupBy("year").agg(exact_mean("wage").alias("mean_wage"))
    return (annual_wages.join(means, "year")
            .select("year", "industry", "wage", "mean_wage",
                    (F.col("wage") - F.col("mean_wage")).cast(MONEY).alias("gap"),
                    ratio("wage", "mean_wage").alias("relative_wage")))


def macro_continent_summary(economies: DataFrame, countries: DataFrame) -> DataFrame:
    """Total GDP, population and GDP per head per continent (as stored) and year."""
    continents = countries.where(F.col("continent").isNotNull()).select("country", "continent")
    rows = economies.join(continents, "country")
    both = F.col("gdp").isNotNull() & F.col("population").isNotNull() & (F.col("population") > 0)
    return (rows.groupBy("continent", "year")
            .agg(F.sum("gdp").alias("gdp"), F.sum("population").alias("population"),
                 F.try_divide(F.sum(F.when(both, F.col("gdp"))),
                              F.sum(F.when(both, F.col("population")))).alias("gdp_per_capita"),
                 F.count(F.lit(1)).alias("n_countries")))


def gdp_per_capita_ranking(macro: DataFrame) -> DataFrame:
    by_year = Window.partitionBy("year").orderBy(F.col("gdp_per_capita").desc())
    return (macro.where(F.col("gdp_per_capita").isNotNull())
            .select("country", "year", "gdp_per_capita",
                    F.rank().over(by_year).cast("int").alias("gdp_rank")))


def gdp_gap_fill(economies: DataFrame) -> DataFrame:
    """Straight-line interpolation of missing GDP between the nearest known years of a country."""
    w = Window.partitionBy("country").orderBy("year")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    known_year = F.when(F.col("gdp").isNotNull(), F.col("year"))
    marked = (economies.select("country", "year", "gdp")
              .withColumn("_py", F.last(known_year, ignorenulls=True).over(before))
              .withColumn("_pg", F.last("gdp", ignorenulls=True).over(before))
              .withColumn("_ny", F.first(known_year, ignorenulls=True).over(after))
              .withColumn("_ng", F.first("gdp", ignorenulls=True).over(after)))
    fill = (F.col("_pg") + (F.col("_ng") - F.col("_pg"))
            * (F.col("year") - F.col("_py")).cast("double")
            / (F.col("_ny") - F.col("_py")).cast("double"))
    can_fill = F.col("gdp").isNull() & F.col("_py").isNotNull() & F.col("_ny").isNotNull()
    return marked.select("country", "year",
                         F.when(can_fill, fill).otherwise(F.col("gdp")).alias("gdp"),
                         can_fill.alias("filled"))
