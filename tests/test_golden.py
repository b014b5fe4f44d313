"""The five questions on a hand-checkable fixture (three years, two industries, three products)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from panelytics import jobs
from panelytics.plans import earlier, marts, questions
from tests.fixtures import golden_tables, write_tables

D = Decimal


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, root, golden_tables())


@pytest.fixture(scope="module")
def panel(spark, golden):
    return jobs.Panel(spark, golden)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_mart_pairs_every_industry_with_every_product(panel):
    mart = panel.mart
    assert mart.count() == 18
    got = {(r["year"], r["industry"], r["product"]): (r["wage"], r["price"]) for r in mart.collect()}
    assert got[(2006, "Mining", "Bread")] == (D("20000.00"), D("16.00"))


def test_wage_decline_counts(panel):
    assert rows(questions.wage_decline_counts(panel.mart), "industry", "decline_years") == [("Mining", 1)]


def test_purchasing_power(panel):
    got = rows(questions.purchasing_power(panel.mart, products=["Bread", "Milk"]),
               "product", "year", "units")
    assert got == [("Bread", 2006, 937), ("Bread", 2007, 982), ("Bread", 2008, 785),
                   ("Milk", 2006, 1071), ("Milk", 2007, 1122), ("Milk", 2008, 1020)]
    ends = rows(questions.purchasing_power(panel.mart, ["Bread"], endpoints_only=True), "year")
    assert ends == [(2006,), (2008,)]


def test_slowest_price_growth_and_rise(panel):
    growth = questions.slowest_price_growth(panel.mart).collect()
    assert [r["product"] for r in growth] == ["Sugar"]
    assert growth[0]["mean_ratio"] == pytest.approx(0.95)
    rise = questions.slowest_price_rise(panel.mart).collect()
    assert [r["product"] for r in rise] == ["Milk"]
    assert rise[0]["mean_ratio"] == pytest.approx(1.075)


def test_yearly_growth_and_regimes(panel):
    growth = rows(questions.yearly_growth(panel.mart), "year", "price", "wage")
    assert growth == [(2006, D("16.67"), D("15000.00")), (2007, D("16.50"), D("16500.00")),
                      (2008, D("18.39"), D("16500.00"))]
    regimes = {r["year"]: r for r in questions.growth_regimes(panel.mart).collect()}
    assert sorted(regimes) == [2007, 2008]
    assert regimes[2007]["regime"] == "wages_faster"
    assert regimes[2007]["relative_growth"] == pytest.approx(0.899820, abs=1e-6)
    assert regimes[2008]["regime"] == "prices_much_faster"
    assert regimes[2008]["relative_growth"] == pytest.approx(1.114545, abs=1e-6)
    assert rows(questions.price_surge_years(panel.mart), "year") == [(2008,)]


def test_gdp_alignment(panel):
    got = questions.gdp_growth_alignment(panel.mart, panel.macro, country="Alfa").collect()
    got = sorted((r["year"], r["next_gdp_ratio"], r["price_ratio"], r["wage_ratio"]) for r in got)
    assert [g[0] for g in got] == [2007, 2008]
    assert got[0][1:] == pytest.approx((1.2, 0.989802, 1.1), abs=1e-6)
    assert got[1][1:] == pytest.approx((0.75, 1.114545, 1.0), abs=1e-6)


def test_macro_mart_keeps_one_continent(panel):
    got = rows(panel.macro, "country", "year", "gdp_per_capita")
    assert [g[0] for g in got] == ["Alfa"] * 4
    assert [g[2] for g in got] == pytest.approx([10.0, 11.0, 13.2, 9.9])


def test_wages_by_label_mix_calculation_bases(panel):
    got = {(r["year"], r["industry"]): r["wage"] for r in panel.wages_by_label.collect()}
    assert got[(2006, "Mining")] == D("19000.00")


def test_wage_decline_events(panel):
    got = rows(earlier.wage_decline_events(panel.wages_by_label),
               "year", "industry", "wage", "prev_wage", "wage_diff")
    assert got == [(2008, "Mining", D("21000.00"), D("22000.00"), D("-1000.00"))]


def test_slowest_price_rise_pct(panel):
    got = rows(earlier.slowest_price_rise_pct(panel.product_prices), "product", "mean_pct")
    assert got == [("Milk", D("7.50"))]


def test_growth_gap_alerts(panel):
    got = rows(earlier.growth_gap_alerts(panel.growth_gaps), "year", "industry", "product", "gap_pp")
    assert got == [(2008, "Mining", "Bread", D("29.55")), (2008, "Mining", "Milk", D("14.55")),
                   (2008, "Retail", "Bread", D("15.91"))]


def test_gdp_growth_summary(panel):
    got = earlier.gdp_growth_summary(panel.src.economies, panel.growth_gaps, country="Alfa").collect()
    assert [(r["year"], r["wage_pct"], r["price_pct"], r["next_gdp_pct"]) for r in got] == [
        (2007, D("12.90"), D("0.00"), D("20.00"))]


def test_macro_growth_mart(panel):
    got = rows(marts.macro_growth_mart(panel.src.economies, panel.src.countries), "year", "gdp_pct")
    assert [g[0] for g in got] == [2006, 2007, 2008, 2009]
    assert got[0][1] is None
    assert [g[1] for g in got[1:]] == pytest.approx([10.0, 20.0, -25.0])


def test_reports_answer_the_questions_the_fixture_supports(spark, golden):
    # The fixture has no bread/milk product names, no 2018 and no Czech GDP,
    # so questions 2 and 5 have nothing to report on it.
    report = jobs.research_report_current(spark, golden)
    assert report.columns == ["question", "subject", "measure", "value", "label"]
    got = {(r["question"], r["subject"], r["measure"]): (r["value"], r["label"])
           for r in report.collect()}
    assert sorted({k[0] for k in got}) == [1, 3, 4]
    assert got[(1, "Mining", "decline_years")] == (1.0, None)
    assert got[(3, "slowest_growth", "product")] == (None, "Sugar")
    assert got[(4, "2008", "regime")] == (None, "prices_much_faster")
    earlier_report = jobs.research_report_earlier(spark, golden)
    got = {(r["question"], r["subject"], r["measure"]): (r["value"], r["label"])
           for r in earlier_report.collect()}
    assert sorted({k[0] for k in got}) == [1, 3, 4]
    assert got[(1, "2008 Mining", "wage_diff")] == (-1000.0, None)
    assert got[(3, "slowest_rise_pct", "product")] == (None, "Milk")
