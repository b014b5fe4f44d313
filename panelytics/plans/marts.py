"""Yearly roll-ups and the two marts every question starts from.

* :func:`annual_prices` - mean price per year and product pack.
* :func:`annual_wages`  - mean full-time-equivalent wage per year and industry.
* :func:`wage_price_mart` - every industry's wage beside every product's price
  in the years both exist.
* :func:`macro_mart` - one continent's GDP, population and GDP per head.

Means are exact decimals rounded half away from zero.  Groups are keyed by
names as stored, so codes that share a name merge.  All aggregations combine
map-side before their shuffle, so a hot category or industry never lands
whole on one task; everything after them is bounded by years x code-list
size, independent of the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelytics.functions.exact import exact_mean, ratio
from panelytics.operators.series import with_previous

PACK = ["product", "pack_size", "unit"]

# Indicator and calculation basis of the average gross wage on full-time equivalents.
WAGE_VALUE_TYPE = 5958
FULL_TIME_CALCULATION = 200
HEADCOUNT_VALUE_TYPE = 4206


def _with_product(clean_prices: DataFrame, categories: DataFrame) -> DataFrame:
    cats = categories.select(
        F.col("code"), F.col("name").alias("product"), F.col("price_value").alias("pack_size"),
        F.col("price_unit").alias("unit"))
    return clean_prices.join(cats, F.col("category_code") == F.col("code"))


def annual_prices(clean_prices: DataFrame, categories: DataFrame,
                  by: Sequence[str] = ()) -> DataFrame:
    """Mean price per (year, product, pack_size, unit), exact, 2 places.

    ``by`` adds grouping columns of the clean table (``region_code`` for the
    regional view).
    """
    joined = _with_product(clean_prices, categories)
    keys = [F.col("price_year").alias("year"), *[F.col(c) for c in by], *[F.col(c) for c in PACK]]
    return joined.groupBy(*keys).agg(exact_mean("value").alias("price"))


def regional_annual_prices(clean_prices: DataFrame, categories: DataFrame) -> DataFrame:
    joined = _with_product(clean_prices, categories)
    return (joined.groupBy(F.col("price_year").alias("year"), "region_code", *PACK)
            .agg(exact_mean("value").alias("price"), F.count(F.lit(1)).alias("n_obs")))


def _wage_rows(clean_payroll: DataFrame, industries: DataFrame, value_type: int,
               calculation: int | None) -> DataFrame:
    rows = clean_payroll.where(F.col("value_type_code") == value_type)
    if calculation is not None:
        rows = rows.where(F.col("calculation_code") == calculation)
    names = industries.select("code", F.col("name").alias("industry"))
    return rows.join(names, F.col("industry_branch_code") == F.col("code"))


def annual_wages(clean_payroll: DataFrame, industries: DataFrame,
                 value_type: int = WAGE_VALUE_TYPE,
                 calculation: int = FULL_TIME_CALCULATION) -> DataFrame:
    """Mean wage per (year, industry name), exact, 2 places."""
    rows = _wage_rows(clean_payroll, industries, value_type, calculation)
    return (rows.groupBy(F.col("payroll_year").alias("year"), "industry")
            .agg(exact_mean("value").alias("wage")))


def quarterly_wages(clean_payroll: DataFrame, industries: DataFrame,
                    value_type: int = WAGE_VALUE_TYPE,
                    calculation: int = FULL_TIME_CALCULATION) -> DataFrame:
    rows = _wage_rows(clean_payroll, industries, value_type, calculation)
    return (rows.groupBy(F.col("payroll_year").alias("year"),
                         F.col("payroll_quarter").alias("quarter"), "industry")
            .agg(exact_mean("value").alias("wage"), F.count("value").alias("n_obs")))


def annual_headcounts(clean_payroll: DataFrame, industries: DataFrame,
                      value_type: int = HEADCOUNT_VALUE_TYPE) -> DataFrame:
    """Mean head count per (year, industry, calculation basis), exact, 2 places."""
    rows = _wage_rows(clean_payroll, industries, value_type, None)
    return (rows.groupBy(F.col("payroll_year").alias("year"), "industry",
                         F.col("calculation_code").alias("calculation"))
            .agg(exact_mean("value").alias("headcount"), F.count(F.lit(1)).alias("n_obs")))


def regional_annual_wages(clean_payroll: DataFrame, value_type: int = WAGE_VALUE_TYPE,
                          calculation: int = FULL_TIME_CALCULATION) -> DataFrame:
    """Mean wage per (year, region) over all industries' regional rows, exact, 2 places."""
    rows = clean_payroll.where((F.col("value_type_code") == value_type)
                               & (F.col("calculation_code") == calculation)
                               & F.col("region_code").isNotNull())
    return (rows.groupBy(F.col("payroll_year").alias("year"), "region_code")
            .agg(exact_mean("value").alias("wage")))


def wage_price_mart(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Every (industry wage, product price) pair of the same year.

    Both sides are aggregates bounded by years x code lists.  Adaptive
    execution measures them after their shuffles and broadcasts the smaller
    one; a shuffle join on ``year`` alone would leave only as many busy tasks
    as there are years.
    """
    return (wages.join(prices, "year")
            .select("year", "industry", "wage", "product", "price", "pack_size", "unit"))


def macro_mart(economies: DataFrame, countries: DataFrame, continent: str = "Europe") -> DataFrame:
    """One continent's yearly GDP, population and GDP per head, NULLs kept."""
    members = countries.where(F.col("continent") == continent).select("country").distinct()
    return (economies.join(members, "country")
            .select("country", "year", "gdp", "population",
                    ratio("gdp", "population").alias("gdp_per_capita")))


def macro_growth_mart(economies: DataFrame, countries: DataFrame,
                      continent: str = "Europe") -> DataFrame:
    """One continent's panel with Gini and unrounded percent GDP change from the previous year.

    The previous year is taken over all of a country's rows (NULL GDP rows
    included) before the NULL-GDP rows are dropped, so the year after a gap
    has no change.  Filtering on the continent first is equivalent because
    the window is per country.
    """
    members = countries.where(F.col("continent") == continent).select("country").distinct()
    panel = economies.join(members, "country").select("country", "year", "gdp", "gini",
                                                     "population")
    with_prev = with_previous(panel, ["country"], "year", {"prev_gdp": "gdp"})
    change = F.try_divide(F.col("gdp") - F.col("prev_gdp"), F.col("prev_gdp")) * F.lit(100.0)
    return (with_prev.where(F.col("gdp").isNotNull())
            .select("country", "year", "gdp", change.alias("gdp_pct"), "gini", "population"))


def annual_wages_by_label(clean_payroll: DataFrame, industries: DataFrame,
                          value_types: DataFrame,
                          label: str = "Průměrná hrubá mzda na zaměstnance") -> DataFrame:
    """Mean wage per (year, industry), indicator chosen by its label, all bases, whole units."""
    chosen = (value_types.where(F.col("name") == label)
              .select(F.col("code").alias("_type")).distinct())
    names = industries.select("code", F.col("name").alias("industry"))
    rows = (clean_payroll.join(chosen, F.col("value_type_code") == F.col("_type"))
            .join(names, F.col("industry_branch_code") == F.col("code")))
    return (rows.groupBy(F.col("payroll_year").alias("year"), "industry")
            .agg(exact_mean("value", places=0).alias("wage")))


def yearly_product_prices(observations: DataFrame) -> DataFrame:
    """Mean of the 2-place observation prices per (year, product name), all packs, 2 places."""
    return observations.groupBy("year", "product").agg(exact_mean("price").alias("price"))


def wage_change_mart(product_prices: DataFrame, wage_changes: DataFrame) -> DataFrame:
    """Yearly product prices beside each industry's wage and its change, same year."""
    return (product_prices.join(wage_changes, "year")
            .select("year", "product", "price", "industry", "wage", "prev_wage", "wage_diff"))
