"""Yearly growth as it was known at the end of each release year.

Late rows and revisions change published figures long after the year they
describe.  :func:`growth_vintages` recomputes the growth table for every release
from what had been delivered by then, so a reader sees how an answer moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelytics.functions.calendar import year_utc
from panelytics.functions.exact import exact_mean, ratio
from panelytics.operators.series import with_previous
from panelytics.operators.vintages import means_by_release, version_intervals
from panelytics.plans import cleaning
from panelytics.plans.marts import PACK, _wage_rows, _with_product, FULL_TIME_CALCULATION, WAGE_VALUE_TYPE
from panelytics.sources.schemas import PAYROLL_TIE_ORDER, PRICE_TIE_ORDER


def last_release_year(prices: DataFrame, payroll: DataFrame) -> int | None:
    """The latest year in which either feed delivered a row; None if neither did."""
    delivered = prices.select(F.col("recorded_at").alias("at")).unionByName(
        payroll.select(F.col("published_at").alias("at")))
    return delivered.agg(year_utc(F.max("at"))).first()[0]


def growth_vintages(prices: DataFrame, payroll: DataFrame, categories: DataFrame, industries: DataFrame,
                    value_types: DataFrame, calculations: DataFrame) -> DataFrame:
    """Mean food price, mean wage and their growth factors per release year and year.

    A release knows the rows delivered by the end of its year, in the version that was
    current then.  Its figures follow the same rules as the yearly growth of today: valid
    rows only, packs and industries weighted equally, years that have both prices and
    wages, growth from the preceding such year.  The last release equals today's table.
    """
    last = last_release_year(prices, payroll) or 0
    ties = [c for c in PRICE_TIE_ORDER if c != "note"]  # the note is the last tie-breaker and not needed
    price_versions = version_intervals(prices.select("id", "recorded_at", *ties), "id", ["recorded_at"] + ties)
    valid_prices = (cleaning.labelled_prices(price_versions, categories).where(F.col("reason").isNull())
                    .withColumn("year", year_utc("date_from")))
    pack_prices = means_by_release(_with_product(valid_prices, categories), ["year", *PACK], "value", last)

    wage_versions = version_intervals(payroll, "id", ["published_at"] + PAYROLL_TIE_ORDER)
    valid_wages = (cleaning.labelled_payroll(wage_versions, industries, value_types, calculations)
                   .where(F.col("reason").isNull()).withColumn("year", F.col("payroll_year")))
    industry_wages = means_by_release(
        _wage_rows(valid_wages, industries, WAGE_VALUE_TYPE, FULL_TIME_CALCULATION), ["year", "industry"],
        "value", last)

    yearly = (pack_prices.groupBy("release_year", "year").agg(exact_mean("mean").alias("price"))
              .join(industry_wages.groupBy("release_year", "year").agg(exact_mean("mean").alias("wage")),
                    ["release_year", "year"]))
    before = with_previous(yearly, ["release_year"], "year", {"prev_price": "price", "prev_wage": "wage"})
    return before.select("release_year", "year", "price", "wage", ratio("price", "prev_price").alias("price_ratio"),
                         ratio("wage", "prev_wage").alias("wage_ratio"))
