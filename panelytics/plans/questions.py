"""The five research questions, answered from the wage-price mart and the macro mart.

1. Do wages fall in some industries?          :func:`wage_decline_counts`
2. How many packs of bread and milk does the mean wage buy?
                                              :func:`purchasing_power`
3. Which food's price rises most slowly?      :func:`slowest_price_growth`, :func:`slowest_price_rise`
4. Did prices outgrow wages by over 10 %?     :func:`growth_regimes`, :func:`price_surge_years`
5. Does GDP growth show in wages or prices?   :func:`gdp_growth_alignment`, :func:`gdp_response_alignment`

The mart is bounded by years x industries x product packs, so every step here
works on a few thousand rows whatever the feed volume; the unpartitioned
windows run over one row per year.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelytics.functions.exact import decimal_lit, exact_mean, ratio, whole_units
from panelytics.operators.series import with_next, with_previous

# Products of question 2, as named in the category list.
BREAD_AND_MILK = ["Chléb konzumní kmínový", "Mléko polotučné pasterované"]


def wage_decline_counts(mart: DataFrame) -> DataFrame:
    """Per industry, the number of years whose wage is strictly below the previous year's."""
    series = mart.select("industry", "year", "wage").distinct()
    with_prev = with_previous(series, ["industry"], "year", {"prev_wage": "wage"})
    return (with_prev.where(F.col("wage") < F.col("prev_wage"))
            .groupBy("industry").agg(F.count(F.lit(1)).alias("decline_years")))


def mean_wage_per_year(mart: DataFrame) -> DataFrame:
    """Mean of the year's industry wages (each industry once), 2 places."""
    return (mart.select("year", "industry", "wage").distinct()
            .groupBy("year").agg(exact_mean("wage").alias("mean_wage")))


def purchasing_power(mart: DataFrame, products: list[str] | None = None,
                     endpoints_only: bool = False) -> DataFrame:
    """Whole packs of the named products that the year's mean wage buys."""
    products = BREAD_AND_MILK if products is None else products
    wages = mean_wage_per_year(mart)
    prices = (mart.where(F.col("product").isin(products))
              .select("year", "product", "pack_size", "unit", "price").distinct())
    if endpoints_only:
        every_year = Window.partitionBy()
        wages = (wages.withColumn("_first", F.min("year").over(every_year))
                 .withColumn("_last", F.max("year").over(every_year))
                 .where((F.col("year") == F.col("_first")) | (F.col("year") == F.col("_last")))
                 .drop("_first", "_last"))
    return (prices.join(wages, "year")
            .select("year", "product", "pack_size", "unit",
                    whole_units("mean_wage", "price").alias("units")))


def product_ratios(mart: DataFrame) -> DataFrame:
    """Per product and year, the unrounded mean price over pack variants and its ratio to the previous year."""
    variants = mart.select("year", "product", "pack_size", "unit", "price").distinct()
    levels = (variants.groupBy("product", "year")
              .agg((F.sum("price").cast("double") / F.count("price")).alias("level")))
    with_prev = with_previous(levels, ["product"], "year", {"prev_level": "level"})
    return with_prev.withColumn("ratio", ratio("level", "prev_level"))


def product_mean_ratios(mart: DataFrame) -> DataFrame:
    """Per product: arithmetic mean of its year-over-year ratios and how many there are."""
    return (product_ratios(mart).where(F.col("prev_level").isNotNull())
            .groupBy("product")
            .agg(F.avg("ratio").alias("mean_ratio"), F.count("ratio").alias("n_ratios"),
                 F.stddev_pop("ratio").alias("std_ratio")))


def slowest_price_growth(mart: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` products with the lowest mean price ratio, falls included; ties by name."""
    means = product_mean_ratios(mart).where(F.col("mean_ratio").isNotNull())
    return (means.orderBy(F.col("mean_ratio").asc(), F.col("product").asc())
            .limit(k).select("product", "mean_ratio"))


def slowest_price_rise(mart: DataFrame, k: int = 1) -> DataFrame:
    """As :func:`slowest_price_growth`, among products whose mean ratio is above 1."""
    means = product_mean_ratios(mart).where(F.col("mean_ratio") > 1)
    return (means.orderBy(F.col("mean_ratio").asc(), F.col("product").asc())
            .limit(k).select("product", "mean_ratio"))


def price_growth_ranking(mart: DataFrame) -> DataFrame:
    """All products ranked by mean price ratio, slowest first; ties share a rank."""
    means = product_mean_ratios(mart).where(F.col("mean_ratio").isNotNull())
    w = Window.orderBy(F.col("mean_ratio").asc())
    return means.select("product", "mean_ratio", "n_ratios",
                        F.rank().over(w).cast("int").alias("growth_rank"))


def yearly_growth(mart: DataFrame) -> DataFrame:
    """Overall mean price and wage per mart year (2 places) and their growth factors."""
    prices = (mart.select("year", "product", "pack_size", "unit", "price").distinct()
              .groupBy("year").agg(exact_mean("price").alias("price")))
    wages = mean_wage_per_year(mart).withColumnRenamed("mean_wage", "wage")
    yearly = prices.join(wages, "year")
    with_prev = with_previous(yearly, [], "year", {"prev_price": "price", "prev_wage": "wage"})
    return with_prev.select(
        "year", "price", "prev_price", ratio("price", "prev_price").alias("price_ratio"),
        "wage", "prev_wage", ratio("wage", "prev_wage").alias("wage_ratio"))


def growth_regimes(mart: DataFrame, threshold: str | Decimal = "1.1") -> DataFrame:
    """Label each year by how price growth compares with wage growth.

    The comparison of ``price_ratio / wage_ratio`` with 1 and ``threshold`` is
    exact: with positive means it equals comparing ``price * prev_wage`` with
    ``prev_price * wage`` (times the threshold) on decimals.
    """
    growth = yearly_growth(mart).where(F.col("prev_price").isNotNull())
    lhs = F.col("price") * F.col("prev_wage")
    rhs = F.col("prev_price") * F.col("wage")
    defined = ((F.col("prev_price") > 0) & (F.col("prev_wage") > 0) & (F.col("wage") > 0)
               & F.col("price").isNotNull())
    regime = (F.when(defined & (lhs < rhs), "wages_faster")
              .when(defined & (lhs == rhs), "equal")
              .when(defined & (lhs > rhs * decimal_lit(threshold)), "prices_much_faster")
              .otherwise("prices_faster"))
    relative = F.when(defined, F.try_divide(F.col("price_ratio"), F.col("wage_ratio")))
    return growth.withColumn("relative_growth", relative).withColumn("regime", regime)


def price_surge_years(mart: DataFrame, threshold: str | Decimal = "1.1") -> DataFrame:
    return growth_regimes(mart, threshold).where(F.col("regime") == "prices_much_faster")


def gdp_forward_growth(macro: DataFrame, country: str = "Czech Republic") -> DataFrame:
    """One country's GDP factor to the next year with known GDP (NULL years skipped)."""
    rows = macro.where((F.col("country") == country) & F.col("gdp").isNotNull())
    ahead = with_next(rows, ["country"], "year", {"next_gdp": "gdp"})
    return ahead.select("country", "year", "gdp", "next_gdp",
                        ratio("next_gdp", "gdp").alias("next_gdp_ratio"),
                        "population", "gdp_per_capita")


def gdp_growth_alignment(mart: DataFrame, macro: DataFrame,
                         country: str = "Czech Republic") -> DataFrame:
    """Forward GDP growth of year t beside price and wage growth into year t."""
    gdp = gdp_forward_growth(macro, country).select("year", "next_gdp_ratio")
    growth = yearly_growth(mart).where(F.col("price_ratio").isNotNull())
    return gdp.join(growth, "year").select("year", "next_gdp_ratio", "price_ratio", "wage_ratio")


def gdp_response_alignment(mart: DataFrame, macro: DataFrame,
                           country: str = "Czech Republic", lags: tuple[int, ...] = (0, 1)) -> DataFrame:
    """GDP growth into year t beside price and wage growth into year t + lag."""
    rows = macro.where((F.col("country") == country) & F.col("gdp").isNotNull())
    back = with_previous(rows, ["country"], "year", {"prev_gdp": "gdp"})
    gdp = (back.select("year", ratio("gdp", "prev_gdp").alias("gdp_ratio"))
           .where(F.col("gdp_ratio").isNotNull()))
    growth = (yearly_growth(mart).where(F.col("price_ratio").isNotNull())
              .select(F.col("year").alias("response_year"), "price_ratio", "wage_ratio"))
    paired = None
    for n in lags:
        shifted = gdp.select("year", F.lit(n).cast("int").alias("response_lag"), "gdp_ratio",
                             (F.col("year") + F.lit(n)).alias("response_year"))
        paired = shifted if paired is None else paired.unionByName(shifted)
    return (paired.join(growth, "response_year")
            .select("year", "response_lag", "gdp_ratio", "response_year", "price_ratio",
                    "wage_ratio"))


def real_wage_index(mart: DataFrame) -> DataFrame:
    """Wage, price and deflated wage indices against the first mart year (= 100)."""
    growth = yearly_growth(mart)
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base = growth.select("year", "price", "wage",
                         F.first("price").over(w).alias("_bp"), F.first("wage").over(w).alias("_bw"))
    wage_index = ratio("wage", "_bw") * F.lit(100.0)
    price_index = ratio("price", "_bp") * F.lit(100.0)
    return (base.withColumn("wage_index", wage_index).withColumn("price_index", price_index)
            .select("year", "wage_index", "price_index",
                    (F.try_divide(F.col("wage_index"), F.col("price_index")) * F.lit(100.0))
                    .alias("real_wage_index")))
