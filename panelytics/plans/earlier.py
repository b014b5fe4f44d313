"""The finer-grained analyses: label-chosen wages, percent changes and growth gaps.

These start from the clean tables rather than the mart, so they also see
years outside the wage/price overlap.  Wages here are chosen by the
indicator's label and mix both calculation bases; percent changes are exact
decimals rounded to 2 places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelytics.functions.exact import (MONEY, decimal_lit, exact_mean, hundred, pct_change,
                                       whole_units)
from panelytics.operators.series import with_next, with_previous

# Years and product patterns of the purchasing-power comparison.
COMPARISON_YEARS = [2006, 2018]
BREAD_AND_MILK_PATTERNS = ["%Chléb%", "%mléko%"]


def wage_changes(wages_by_label: DataFrame) -> DataFrame:
    """Each industry's wage with its previous available year's wage and the difference."""
    with_prev = with_previous(wages_by_label, ["industry"], "year", {"prev_wage": "wage"})
    return with_prev.select("year", "industry", "wage", "prev_wage",
                            (F.col("wage") - F.col("prev_wage")).cast(MONEY).alias("wage_diff"))


def wage_decline_events(wages_by_label: DataFrame) -> DataFrame:
    """Every fall of an industry's wage, largest first, then latest year first."""
    return (wage_changes(wages_by_label).where(F.col("wage") < F.col("prev_wage"))
            .orderBy(F.col("wage_diff").asc(), F.col("year").desc()))


def in_years(df: DataFrame, years: list[int] | None = None) -> DataFrame:
    return df.where(F.col("year").isin(COMPARISON_YEARS if years is None else years))


def period_bounds(observations: DataFrame) -> DataFrame:
    """First and last year with clean observations (NULLs when there are none)."""
    return observations.agg(F.min("year").cast("int").alias("first_year"),
                            F.max("year").cast("int").alias("last_year"))


def purchasing_power_by_industry(prices_in_years: DataFrame, wages_in_years: DataFrame,
                                 patterns: list[str] | None = None) -> DataFrame:
    """Whole packs each industry's wage buys, for products matching any pattern.

    Matching ignores case but not accents (``ILIKE``).
    """
    patterns = BREAD_AND_MILK_PATTERNS if patterns is None else patterns
    match = None
    for pattern in patterns:
        cond = F.col("product").ilike(pattern)
        match = cond if match is None else (match | cond)
    products = prices_in_years.where(match)
    return (products.join(wages_in_years, "year")
            .select("year", "product", "pack_size", "unit", "industry", "wage",
                    whole_units("wage", "price").alias("units")))


def wage_growth_pct(wages_by_label: DataFrame) -> DataFrame:
    changes = wage_changes(wages_by_label).where(F.col("prev_wage").isNotNull())
    return changes.select("year", "industry", "wage", "prev_wage",
                          pct_change("wage", "prev_wage").alias("wage_pct"))


def price_growth_pct(product_prices: DataFrame) -> DataFrame:
    with_prev = with_previous(product_prices, ["product"], "year", {"prev_price": "price"})
    return (with_prev.where(F.col("prev_price").isNotNull())
            .select("year", "product", "price", "prev_price",
                    pct_change("price", "prev_price").alias("price_pct")))


def slowest_price_rise_pct(product_prices: DataFrame, k: int = 1) -> DataFrame:
    """Product with the lowest positive mean yearly percent change (mean rounded first)."""
    with_prev = with_previous(product_prices, ["product"], "year", {"prev_price": "price"})
    cur, prev = F.col("price").cast(MONEY), F.col("prev_price").cast(MONEY)
    pct = F.try_divide(cur - prev, prev) * hundred()
    means = (with_prev.where(F.col("prev_price").isNotNull())
             .groupBy("product")
             .agg(F.round(F.try_divide(F.sum(pct), F.count(pct)), 2).cast(MONEY).alias("mean_pct")))
    return (means.where(F.col("mean_pct") > 0)
            .orderBy(F.col("mean_pct").asc(), F.col("product").asc()).limit(k))


def growth_gaps(wage_growth: DataFrame, price_growth: DataFrame) -> DataFrame:
    """Price growth minus wage growth, in percentage points, per year, industry and product.

    Both inputs are bounded by years x code lists; the join on year is
    planned by adaptive execution once their sizes are measured.
    """
    return (wage_growth.join(price_growth, "year")
            .select("year", "industry", "wage", "prev_wage", "wage_pct", "product", "price",
                    "prev_price", "price_pct",
                    (F.col("price_pct") - F.col("wage_pct")).cast(MONEY).alias("gap_pp")))


def growth_gap_alerts(gaps: DataFrame, threshold: str | Decimal = "10") -> DataFrame:
    return (gaps.where(F.col("gap_pp") > decimal_lit(threshold))
            .withColumn("gap_label", F.lit("above_threshold")))


def gdp_growth_summary(economies: DataFrame, gaps: DataFrame,
                       country: str = "Czech Republic") -> DataFrame:
    """Yearly means of the gap table beside the country's GDP change to the next summarised year."""
    gdp = economies.where(F.col("country") == country).select("year", "gdp")
    yearly = (gdp.join(gaps, "year").groupBy("year", "gdp")
              .agg(exact_mean("wage").alias("wage"), exact_mean("wage_pct").alias("wage_pct"),
                   exact_mean("price").alias("price"), exact_mean("price_pct").alias("price_pct")))
    ahead = with_next(yearly, [], "year", {"next_gdp": "gdp"})
    # GDP is a measured double: the change is computed in floating point and
    # its decimal value rounded half away from zero, as for any float figure.
    change = F.try_divide(F.col("next_gdp") - F.col("gdp"), F.col("gdp")) * F.lit(100.0)
    next_pct = F.round(change.cast("decimal(38,10)"), 2).cast(MONEY)
    return (ahead.where(F.col("next_gdp").isNotNull())
            .select("year", "gdp", "wage", "wage_pct", "price", "price_pct", "next_gdp",
                    next_pct.alias("next_gdp_pct")))
