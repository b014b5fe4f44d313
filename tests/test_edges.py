"""Edge cases of the rules: revisions, validation order, exact rounding, gaps, ties and thresholds.

All input rows are invented for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelytics.plans import analytics, cleaning, earlier, marts, questions
from panelytics.sources.schemas import CATEGORIES, ECONOMIES, PAYROLL, PRICES
from tests.fixtures import payroll_row, price_row, ts

D = Decimal


def prices_df(spark, rows):
    return spark.createDataFrame(rows, PRICES)


def cats(spark, rows=None):
    rows = rows or [(1, "Bread", 1.0, "kg"), (2, "Milk", 1.0, "l")]
    return spark.createDataFrame(rows, CATEGORIES)


def mart_df(spark, wages, prices):
    """A mart from (year, industry, wage) and (year, product, price) lists."""
    w = spark.createDataFrame([(y, i, D(str(v))) for y, i, v in wages],
                              "year int, industry string, wage decimal(18,2)")
    p = spark.createDataFrame([(y, n, 1.0, "kg", D(str(v))) for y, n, v in prices],
                              "year int, product string, pack_size double, unit string, "
                              "price decimal(18,2)")
    return marts.wage_price_mart(w, p)


def test_latest_delivery_wins_and_resends_collapse(spark):
    rows = [price_row(1, 10.0, 1, ts(2010, 1, 4), recorded=ts(2010, 1, 20)),
            price_row(1, 12.0, 1, ts(2010, 1, 4), recorded=ts(2010, 3, 1), note="revize údaje"),
            price_row(1, 12.0, 1, ts(2010, 1, 4), recorded=ts(2010, 3, 1), note="revize údaje"),
            price_row(2, 5.0, 1, ts(2010, 1, 4), recorded=ts(2010, 1, 20)),
            price_row(2, 5.0, 1, ts(2010, 1, 4), recorded=ts(2010, 1, 20))]
    current = cleaning.current_prices(prices_df(spark, rows))
    got = sorted((r["id"], r["value"], r["note"]) for r in current.collect())
    assert got == [(1, 12.0, "revize údaje"), (2, 5.0, None)]
    again = cleaning.current_prices(current)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in current.collect())


def test_same_delivery_time_ties_go_to_larger_value_null_lowest(spark):
    at = ts(2010, 2, 1)
    rows = [price_row(7, None, 1, ts(2010, 1, 4), recorded=at),
            price_row(7, 3.0, 1, ts(2010, 1, 4), recorded=at),
            price_row(7, 2.0, 1, ts(2010, 1, 4), recorded=at)]
    got = cleaning.current_prices(prices_df(spark, rows)).collect()
    assert [(r["id"], r["value"]) for r in got] == [(7, 3.0)]


def test_price_rules_report_the_first_broken_rule(spark):
    start = ts(2010, 1, 4)
    rows = [price_row(1, None, 9, start, end=None),        # null value beats the rest
            price_row(2, 0.0, 1, start),
            price_row(3, 5.0, 1, start, end=None),
            price_row(4, 5.0, 1, start, end=ts(2010, 1, 1)),
            price_row(5, 5.0, 99, start),
            price_row(6, 5.0, 1, start)]
    current = cleaning.current_prices(prices_df(spark, rows))
    bad = {r["id"]: r["reason"] for r in cleaning.quarantined_prices(current, cats(spark)).collect()}
    assert bad == {1: "null_value", 2: "non_positive_value", 3: "null_end",
                   4: "end_before_start", 5: "unknown_category"}
    clean = cleaning.clean_prices(current, cats(spark)).collect()
    assert [(r["id"], r["price_year"]) for r in clean] == [(6, 2010)]


def test_payroll_rules_case_sensitive_codes_and_null_branch(spark):
    rows = [payroll_row(1, 100.0, 5958, 200, "c", 2010),
            payroll_row(2, 100.0, 5958, 200, None, 2010),
            payroll_row(3, -1.0, 5958, 200, "A", 2010),
            payroll_row(4, 100.0, 1, 200, "A", 2010),
            payroll_row(5, 100.0, 5958, 300, "A", 2010),
            payroll_row(6, 100.0, 5958, 200, "A", 2010, quarter=5)]
    current = cleaning.current_payroll(spark.createDataFrame(rows, PAYROLL))
    industries = spark.createDataFrame([("A", "Mining"), ("C", "Factories")], "code string, name string")
    vtypes = spark.createDataFrame([(5958, "wage")], "code int, name string")
    calcs = spark.createDataFrame([(100, "p"), (200, "f")], "code int, name string")
    bad = {r["id"]: r["reason"]
           for r in cleaning.quarantined_payroll(current, industries, vtypes, calcs).collect()}
    assert bad == {1: "unknown_industry", 3: "negative_value", 4: "unknown_value_type",
                   5: "unknown_calculation", 6: "bad_quarter"}
    clean = cleaning.clean_payroll(current, industries, vtypes, calcs)
    assert [r["id"] for r in clean.collect()] == [2]


def test_half_cent_mean_rounds_away_from_zero(spark):
    rows = [price_row(1, 1.00, 1, ts(2010, 3, 1)), price_row(2, 1.01, 1, ts(2010, 3, 8))]
    clean = cleaning.clean_prices(prices_df(spark, rows), cats(spark))
    got = marts.annual_prices(clean, cats(spark)).collect()
    assert [r["price"] for r in got] == [D("1.01")]


def test_observation_over_new_year_counts_in_start_year(spark):
    rows = [price_row(1, 2.0, 1, ts(2009, 12, 29), end=ts(2010, 1, 4))]
    clean = cleaning.clean_prices(prices_df(spark, rows), cats(spark))
    assert [r["year"] for r in marts.annual_prices(clean, cats(spark)).collect()] == [2009]
    audit = cleaning.cross_year_audit(clean, cats(spark)).collect()
    assert [(r["year"], r["end_year"]) for r in audit] == [(2009, 2010)]


def test_gap_in_series_is_one_step_and_flat_is_no_decline(spark):
    mart = mart_df(spark, [(2006, "X", 100), (2008, "X", 90), (2006, "Y", 100), (2008, "Y", 100)],
                   [(2006, "Bread", 1), (2008, "Bread", 1)])
    got = [(r["industry"], r["decline_years"]) for r in questions.wage_decline_counts(mart).collect()]
    assert got == [("X", 1)]


def test_mean_growth_is_arithmetic_and_single_year_products_drop_out(spark):
    mart = mart_df(spark, [(2006, "X", 1), (2007, "X", 1), (2008, "X", 1)],
                   [(2006, "A", 10), (2007, "A", 20), (2008, "A", 10), (2006, "Solo", 5)])
    got = {r["product"]: r["mean_ratio"] for r in questions.product_mean_ratios(mart).collect()}
    assert got == {"A": pytest.approx(1.25)}
    assert questions.slowest_price_rise(mart).collect()[0]["mean_ratio"] == pytest.approx(1.25)


def test_ties_break_by_product_name(spark):
    mart = mart_df(spark, [(2006, "X", 1), (2007, "X", 1)],
                   [(2006, "Beta", 10), (2007, "Beta", 11), (2006, "Alpha", 20), (2007, "Alpha", 22)])
    assert [r["product"] for r in questions.slowest_price_growth(mart).collect()] == ["Alpha"]


def test_tiny_rise_counts_for_ratio_not_for_rounded_percent(spark):
    mart = mart_df(spark, [(2006, "X", 1), (2007, "X", 1)], [(2006, "A", 1000.00), (2007, "A", 1000.01)])
    assert [r["product"] for r in questions.slowest_price_rise(mart).collect()] == ["A"]
    prices = spark.createDataFrame([(2006, "A", D("1000.00")), (2007, "A", D("1000.01"))],
                                   "year int, product string, price decimal(18,2)")
    assert earlier.slowest_price_rise_pct(prices).collect() == []


def test_regime_labels_equal_and_threshold(spark):
    equal = mart_df(spark, [(2006, "X", 300), (2007, "X", 400)], [(2006, "A", 3), (2007, "A", 4)])
    assert [r["regime"] for r in questions.growth_regimes(equal).collect()] == ["equal"]
    edge = mart_df(spark, [(2006, "X", 100), (2007, "X", 100)], [(2006, "A", 100), (2007, "A", 110)])
    assert [r["regime"] for r in questions.growth_regimes(edge).collect()] == ["prices_faster"]
    assert questions.price_surge_years(edge).collect() == []


def test_exact_quotient_and_pack_size_not_applied(spark):
    mart = mart_df(spark, [(2006, "X", 0.30)], [(2006, "A", 0.10)])
    assert [r["units"] for r in questions.purchasing_power(mart, ["A"]).collect()] == [3]
    w = spark.createDataFrame([(2006, "X", D("100"))], "year int, industry string, wage decimal(18,2)")
    p = spark.createDataFrame([(2006, "Honey", 0.5, "kg", D("10"))],
                              "year int, product string, pack_size double, unit string, "
                              "price decimal(18,2)")
    got = questions.purchasing_power(marts.wage_price_mart(w, p), ["Honey"]).collect()
    assert [r["units"] for r in got] == [10]


def test_null_gdp_skipped_forward_but_breaks_backward_change(spark):
    econ = spark.createDataFrame(
        [("Alfa", 2000, 100.0, 1.0, None, None, None), ("Alfa", 2001, None, 1.0, None, None, None),
         ("Alfa", 2002, 121.0, 0.0, None, None, None)], ECONOMIES)
    countries = spark.createDataFrame([("Alfa", "ALF", "Europe", None)],
                                      "country string, iso3 string, continent string, capital_city string")
    macro = marts.macro_mart(econ, countries)
    per_head = {r["year"]: r["gdp_per_capita"] for r in macro.collect()}
    assert per_head[2002] is None
    fwd = {r["year"]: r["next_gdp_ratio"]
           for r in questions.gdp_forward_growth(macro, "Alfa").collect()}
    assert fwd[2000] == pytest.approx(1.21) and fwd[2002] is None
    back = {r["year"]: r["gdp_pct"] for r in marts.macro_growth_mart(econ, countries).collect()}
    assert back == {2000: None, 2002: None}
    filled = {r["year"]: (r["gdp"], r["filled"]) for r in analytics.gdp_gap_fill(econ).collect()}
    assert filled[2001] == (pytest.approx(110.5), True)


def test_pattern_search_ignores_case_but_not_accents(spark):
    categories = cats(spark, [(1, "MLÉKO trvanlivé", 1.0, "l"), (2, "mleko ovesne", 1.0, "l"),
                              (3, "Chléb", 1.0, "kg")])
    found = analytics.product_name_search(categories, prices_df(spark, []).withColumn(
        "price_year", F.lit(2010)))
    assert sorted(r["code"] for r in found.collect()) == [1, 3]
    prices = spark.createDataFrame([(2006, "MLÉKO trvanlivé", 1.0, "l", D("10")),
                                    (2006, "mleko ovesne", 1.0, "l", D("10"))],
                                   "year int, product string, pack_size double, unit string, "
                                   "price decimal(18,2)")
    wages = spark.createDataFrame([(2006, "X", D("100"))], "year int, industry string, wage decimal(18,2)")
    got = earlier.purchasing_power_by_industry(prices, wages).collect()
    assert [r["product"] for r in got] == ["MLÉKO trvanlivé"]


def test_decline_streaks(spark):
    wages = spark.createDataFrame([(y, "X", D(str(v))) for y, v in
                                   [(2000, 5), (2001, 4), (2002, 3), (2003, 6), (2004, 5), (2005, 4)]],
                                  "year int, industry string, wage decimal(18,2)")
    got = analytics.wage_decline_streaks(wages).collect()
    assert [(r["longest_streak"], r["streak_end_year"], r["decline_years"]) for r in got] == [(2, 2005, 4)]
