"""Growth comparisons on hand-built yearly tables whose answers are worked out by hand.

All rows are invented for the tests.  They include a pack that skips a year,
a pack without a pack size, a zero price, national rows without a region and
an industry that disappears, so that the year-step rules are exercised.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from panelytics.plans import analytics, growth

D = Decimal
PRICES = "year int, product string, pack_size double, unit string, price decimal(18,2)"
WAGES = "year int, industry string, wage decimal(18,2)"


def by_key(df, n_keys):
    return {tuple(r[:n_keys]): tuple(r[n_keys:]) for r in df.collect()}


def test_price_index_chain(spark):
    rows = [(2006, "Bread", 1.0, "kg", D("10.00")), (2006, "Milk", 1.0, "l", D("20.00")),
            (2007, "Bread", 1.0, "kg", D("11.00")), (2007, "Milk", 1.0, "l", D("22.00")),
            (2007, "Sugar", 1.0, "kg", D("5.00")),
            (2008, "Bread", 1.0, "kg", D("12.10")), (2008, "Sugar", 1.0, "kg", D("5.50")),
            (2009, "Eggs", None, "pcs", D("3.00")), (2010, "Eggs", None, "pcs", D("3.30"))]
    prices = spark.createDataFrame(rows, PRICES)
    got = by_key(growth.price_index_chain(prices, analytics.food_price_index(prices)), 1)
    assert set(got) == {(2006,), (2007,), (2008,), (2009,), (2010,)}

    n, link, chained, fixed, geo = got[(2006,)]
    assert (n, link) == (0, None)
    assert chained == pytest.approx(100.0) and fixed == pytest.approx(100.0)
    assert geo == pytest.approx(100.0)

    n, link, chained, fixed, geo = got[(2007,)]
    assert n == 2 and link == pytest.approx(1.1)
    assert (chained, fixed, geo) == pytest.approx((110.0, 110.0, 110.0))

    # Milk is missing in 2008; the link uses bread and sugar, the fixed base bread only.
    n, link, chained, fixed, geo = got[(2008,)]
    assert n == 2 and link == pytest.approx(17.6 / 16.0)
    assert (chained, fixed, geo) == pytest.approx((121.0, 121.0, 121.0))

    # Nothing priced in 2009 was priced in 2008: the chain breaks and stays broken.
    assert got[(2009,)] == (0, None, None, None, None)
    n, link, chained, fixed, geo = got[(2010,)]
    assert n == 1 and link == pytest.approx(1.1)
    assert (chained, fixed, geo) == (None, None, None)


def test_wage_price_elasticity(spark):
    wages = spark.createDataFrame(
        [(2006, "A", D("90.00")), (2006, "B", D("110.00")), (2007, "A", D("100.00")),
         (2007, "B", D("120.00")), (2008, "A", D("110.00")), (2009, "A", D("121.00"))], WAGES)
    rows = [(2005, "Bread", 1.0, "kg", D("1.00"))]
    for year, bread, milk in ((2006, "10.00", "20.00"), (2007, "12.00", "20.00"),
                              (2008, "12.00", "20.00"), (2009, "14.40", "20.00")):
        rows += [(year, "Bread", 1.0, "kg", D(bread)), (year, "Milk", 1.0, "l", D(milk))]
    rows += [(2006, "Sugar", 1.0, "kg", D("5.00")), (2008, "Sugar", 1.0, "kg", D("5.50")),
             (2009, "Sugar", 1.0, "kg", D("5.50"))]
    fitted = growth.wage_price_elasticity(wages, spark.createDataFrame(rows, PRICES))
    got = {(r["product"],): (r["n_years"], r["elasticity"], r["correlation"])
           for r in fitted.collect()}
    # Mean wage growth is 0.1, 0, 0.1; bread grows 0.2, 0, 0.2 and milk not at all.
    # 2005 has no wages, so bread's jump from 1.00 never counts; sugar has one usable step.
    assert set(got) == {("Bread",), ("Milk",)}
    n, elasticity, corr = got[("Bread",)]
    assert n == 3 and elasticity == pytest.approx(2.0) and corr == pytest.approx(1.0)
    n, elasticity, corr = got[("Milk",)]
    assert n == 3 and elasticity == pytest.approx(0.0, abs=1e-12) and corr is None


def test_regional_price_dispersion(spark):
    schema = ("year int, region_code string, product string, pack_size double, unit string, "
              "price decimal(18,2), n_obs long")
    rows = [(2006, "R1", "Bread", 1.0, "kg", D("10.00"), 1),
            (2006, "R2", "Bread", 1.0, "kg", D("20.00"), 1),
            (2006, None, "Bread", 1.0, "kg", D("100.00"), 1),
            (2006, "R1", "Milk", 1.0, "l", D("0.00"), 1),
            (2006, "R2", "Milk", 1.0, "l", D("4.00"), 1),
            (2006, "R1", "Sugar", 1.0, "kg", D("5.00"), 1),
            (2007, "R1", "Bread", 1.0, "kg", D("10.00"), 1),
            (2007, "R2", "Bread", 1.0, "kg", D("10.00"), 2),
            (2007, "R3", "Bread", 1.0, "kg", D("10.00"), 3)]
    got = by_key(growth.regional_price_dispersion(spark.createDataFrame(rows, schema)), 2)
    assert set(got) == {(2006, "Bread"), (2006, "Milk"), (2007, "Bread")}
    pack_size, unit, n, lo, hi, mean, spread, cv = got[(2006, "Bread")]
    assert (n, lo, hi, mean) == (2, D("10.00"), D("20.00"), D("15.00"))
    assert spread == pytest.approx(2.0) and cv == pytest.approx(5.0 / 15.0)
    pack_size, unit, n, lo, hi, mean, spread, cv = got[(2006, "Milk")]
    assert (n, mean, spread) == (2, D("2.00"), None) and cv == pytest.approx(1.0)
    pack_size, unit, n, lo, hi, mean, spread, cv = got[(2007, "Bread")]
    assert n == 3 and spread == pytest.approx(1.0) and cv == pytest.approx(0.0, abs=1e-12)


def test_industry_headcount_shift(spark):
    heads = spark.createDataFrame(
        [(2006, "A", 100, D("100.00"), 1), (2006, "B", 100, D("300.00"), 1),
         (2006, "A", 200, D("999.00"), 1), (2007, "A", 100, D("200.00"), 1),
         (2007, "B", 100, D("200.00"), 1), (2008, "A", 100, D("100.00"), 1),
         (2008, "C", 100, D("100.00"), 1)],
        "year int, industry string, calculation int, headcount decimal(18,2), n_obs long")
    wages = spark.createDataFrame(
        [(2006, "A", D("1000.00")), (2007, "A", D("1100.00")), (2008, "A", D("1155.00")),
         (2006, "B", D("500.00")), (2008, "C", D("700.00"))], WAGES)
    got = by_key(growth.industry_headcount_shift(heads, wages), 2)
    assert set(got) == {(2006, "A"), (2006, "B"), (2007, "A"), (2007, "B"), (2008, "A"),
                        (2008, "C")}

    def check(key, share, prev_share, change, wage, prev_wage, pct):
        h, s, ps, ch, w, pw, p = got[key]
        assert s == pytest.approx(share)
        assert (ps is None) == (prev_share is None) and (ch is None) == (change is None)
        if prev_share is not None:
            assert ps == pytest.approx(prev_share) and ch == pytest.approx(change, abs=1e-9)
        assert (w, pw, p) == (wage, prev_wage, pct)

    check((2006, "A"), 0.25, None, None, D("1000.00"), None, None)
    check((2006, "B"), 0.75, None, None, D("500.00"), None, None)
    check((2007, "A"), 0.5, 0.25, 25.0, D("1100.00"), D("1000.00"), D("10.00"))
    check((2007, "B"), 0.5, 0.75, -25.0, None, D("500.00"), None)
    check((2008, "A"), 0.5, 0.5, 0.0, D("1155.00"), D("1100.00"), D("5.00"))
    check((2008, "C"), 0.5, None, None, D("700.00"), None, None)


def test_correlation_of_constant_growth_is_null(spark):
    alignment = spark.createDataFrame(
        [(0, 1.1, 1.05, 1.02), (0, 1.2, 1.05, 1.04), (0, 1.0, 1.05, 1.00), (0, 1.3, 1.05, 1.06)],
        "response_lag int, gdp_ratio double, price_ratio double, wage_ratio double")
    got = {(r["measure"], r["response_lag"]): r for r in analytics.gdp_wage_correlation(alignment).collect()}
    assert got["price", 0]["n_years"] == 4 and got["price", 0]["correlation"] is None
    assert got["wage", 0]["correlation"] == pytest.approx(1.0)
    assert got["price", 1]["n_years"] == got["wage", 1]["n_years"] == 0


def test_wage_dispersion_by_year(spark):
    wages = spark.createDataFrame(
        [(2006, "A", D("100.00")), (2006, "B", D("300.00")), (2007, "A", D("200.00")),
         (2007, "B", D("200.00")), (2007, "C", None), (2009, "A", D("0.00")),
         (2009, "B", D("10.00")), (None, "A", D("50.00"))], WAGES)
    got = by_key(growth.wage_dispersion_by_year(wages), 1)
    assert set(got) == {(2006,), (2007,), (2009,), (None,)}
    n, lo, hi, mean, spread, cv, change = got[(2006,)]
    assert (n, lo, hi, mean) == (2, D("100.00"), D("300.00"), D("200.00"))
    assert spread == pytest.approx(3.0) and cv == pytest.approx(0.5) and change is None
    n, lo, hi, mean, spread, cv, change = got[(2007,)]
    assert n == 2 and spread == pytest.approx(1.0)
    assert cv == pytest.approx(0.0, abs=1e-12) and change == pytest.approx(-0.5)
    # 2008 has no wages, so 2009 is compared with 2007; a zero wage leaves the ratio undefined.
    n, lo, hi, mean, spread, cv, change = got[(2009,)]
    assert spread is None and cv == pytest.approx(1.0) and change == pytest.approx(1.0)
    assert got[(None,)][-1] is None


def test_regional_real_wage(spark):
    wages = spark.createDataFrame(
        [(2006, "R1", D("1000.00")), (2007, "R1", D("1100.00")), (2008, "R1", D("1331.00")),
         (2006, "R2", D("500.00")), (2007, "R2", D("600.00")), (2008, "R2", D("600.00"))],
        "year int, region_code string, wage decimal(18,2)")
    schema = ("year int, region_code string, product string, pack_size double, unit string, "
              "price decimal(18,2), n_obs long")
    rows = [(2005, "R1", "Bread", 1.0, "kg", D("9.00"), 1),
            (2006, "R1", "Bread", 1.0, "kg", D("10.00"), 1),
            (2006, "R1", "Milk", 1.0, "l", D("20.00"), 1),
            (2006, None, "Bread", 1.0, "kg", D("100.00"), 1),
            (2007, "R1", "Bread", 1.0, "kg", D("11.00"), 1),
            (2007, "R1", "Milk", 1.0, "l", D("22.00"), 1),
            (2008, "R1", "Bread", 1.0, "kg", D("12.10"), 1),
            (2008, "R1", "Eggs", None, "pcs", D("3.00"), 1),
            (2007, "R2", "Bread", 1.0, "kg", D("10.00"), 1),
            (2008, "R2", "Bread", 1.0, "kg", D("0.00"), 1),
            (2008, "R2", "Milk", 1.0, "l", D("5.00"), 1)]
    got = by_key(growth.regional_real_wage(wages, spark.createDataFrame(rows, schema)), 2)
    # R1 starts in 2006 (2005 has no wage); R2 in 2007 (2006 has no prices).
    assert set(got) == {(2006, "R1"), (2007, "R1"), (2008, "R1"), (2007, "R2"), (2008, "R2")}
    expected = {(2006, "R1"): (100.0, 2, 100.0, 100.0), (2007, "R1"): (110.0, 2, 110.0, 100.0),
                (2008, "R1"): (133.1, 1, 121.0, 110.0), (2007, "R2"): (100.0, 1, 100.0, 100.0)}
    for key, (wage_index, n, price_index, real) in expected.items():
        _, wi, np_, pi, rw = got[key]
        assert n == np_ and (wi, pi, rw) == pytest.approx((wage_index, price_index, real))
    # In 2008 R2's only packs are a zero price and a product it had no base price for.
    _, wi, n, pi, rw = got[(2008, "R2")]
    assert wi == pytest.approx(100.0) and (n, pi, rw) == (0, None, None)


def test_industry_real_wage(spark):
    wages = spark.createDataFrame(
        [(2005, "A", D("900.00")), (2006, "A", D("1000.00")), (2007, "A", D("1100.00")),
         (2008, "A", D("1210.00")), (2009, "A", D("1300.00")), (2007, "B", D("500.00")),
         (2008, "B", D("605.00"))], WAGES)
    indices = spark.createDataFrame([(2006, 100.0), (2007, 110.0), (2008, 121.0), (2009, None)],
                                    "year int, chained_index double")
    got = by_key(growth.industry_real_wage(wages, indices), 2)
    # 2005 has no index and the chain is broken in 2009; B's base year is 2007.
    assert set(got) == {(2006, "A"), (2007, "A"), (2008, "A"), (2007, "B"), (2008, "B")}
    expected = {(2006, "A"): (100.0, 100.0, 100.0), (2007, "A"): (110.0, 110.0, 100.0),
                (2008, "A"): (121.0, 121.0, 100.0), (2007, "B"): (100.0, 100.0, 100.0),
                (2008, "B"): (121.0, 110.0, 110.0)}
    for key, want in expected.items():
        assert got[key][1:] == pytest.approx(want)


MART = "year int, industry string, wage decimal(18,2), product string, price decimal(18,2), pack_size double, unit string"


def test_contributions_add_up_to_the_growth_of_the_mean_price(spark):
    packs = [(2006, "Bread", "10.00", 1.0, "kg"), (2006, "Milk", "20.00", 1.0, None), (2006, "Tea", "6.00", 1.0, "g"),
             (2009, "Bread", "13.00", 1.0, "kg"), (2009, "Milk", "20.00", 1.0, None), (2009, "Eggs", "3.00", None, "ks"),
             (2009, "Cheese", "14.00", 1.0, "kg")]
    mart = spark.createDataFrame([(y, industry, D("100.00"), name, D(price), size, unit)
                                  for y, name, price, size, unit in packs for industry in "AB"], MART)
    got = {r["product"]: r for r in growth.price_growth_contributions(mart).collect()}
    assert {name: (r["year"], r["status"]) for name, r in got.items()} == {
        "Bread": (2009, "stayed"), "Milk": (2009, "stayed"), "Tea": (2009, "left"), "Eggs": (2009, "entered"),
        "Cheese": (2009, "entered")}
    # The mean of 2006 is 12 and four packs are priced in 2009, so one crown is 100 / 48 of a percentage point.
    assert got["Milk"]["contribution_pp"] == 0
    assert got["Bread"]["contribution_pp"] == pytest.approx(3 * 100 / 48)
    assert got["Tea"]["contribution_pp"] == pytest.approx(6 * 100 / 48)
    assert got["Eggs"]["contribution_pp"] == pytest.approx(-9 * 100 / 48)
    assert sum(r["contribution_pp"] for r in got.values()) == pytest.approx((12.5 / 12 - 1) * 100)


def test_contributions_to_a_mean_of_zero_are_null(spark):
    mart = spark.createDataFrame([(2006, "A", D("1.00"), "Bread", D("0.00"), 1.0, "kg"),
                                  (2007, "A", D("1.00"), "Bread", D("5.00"), 1.0, "kg")], MART)
    assert [r["contribution_pp"] for r in growth.price_growth_contributions(mart).collect()] == [None]


def test_backtest_equals_a_separate_fit_for_every_year(spark):
    years, prices = [2004, 2005, 2007, 2008, 2012, 2013], [10.0, 12.5, 11.0, 15.25, 14.0, 30.0]
    rows = [(y, "Milk", 1.0, None, D(str(v))) for y, v in zip(years, prices)]
    short = [(y, "Tea", 1.0, "g", D("5.00")) for y in (2004, 2005, 2006)]
    got = analytics.forecast_backtest(spark.createDataFrame(rows + short, PRICES),
                                      spark.createDataFrame([(y, "Mining", D("10.00") * (y - 2000))
                                                             for y in range(2004, 2010)], WAGES))
    result = {(r["measure"], r["series"]): r for r in got.collect()}
    assert set(result) == {("price", "Milk"), ("wage", "Mining")}
    trend, naive = [], []
    for k in range(3, len(years)):
        line = np.polyfit(np.array(years[:k]) - 2000, prices[:k], 1)
        trend.append(abs(np.polyval(line, years[k] - 2000) - prices[k]))
        naive.append(abs(prices[k - 1] - prices[k]))
    milk = result["price", "Milk"]
    assert (milk["n_tests"], milk["unit"]) == (3, None)
    assert milk["trend_error"] == pytest.approx(np.mean(trend), abs=1e-6)
    assert milk["naive_error"] == pytest.approx(np.mean(naive), abs=1e-6)
    assert tuple(result["wage", "Mining"])[4:] == (3, 0.0, 10.0)
