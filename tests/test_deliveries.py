"""Answers as known at each release, the account of every delivered row, and results read by name.

All input rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from panelytics import jobs
from panelytics.plans import quality, questions, vintages
from panelytics.plans.marts import annual_prices, annual_wages, wage_price_mart
from panelytics.plans import cleaning
from tests.fixtures import frames, golden_tables, payroll_row, price_row, ts, write_tables

LISTS = ("categories", "industries", "value_types", "calculations")


def delivered_late() -> dict[str, list[tuple]]:
    """Prices of 2006 and 2007: one revised in 2009, one made invalid in 2010, one first delivered in 2010."""
    tables = golden_tables()
    tables["prices"] = [
        price_row(1, 10.0, 1, ts(2006, 5, 1)), price_row(2, 20.0, 2, ts(2006, 5, 1)),
        price_row(3, 12.0, 1, ts(2007, 5, 1)), price_row(4, 24.0, 2, ts(2007, 5, 1)),
        price_row(3, 15.0, 1, ts(2007, 5, 1), recorded=ts(2009, 3, 1)),
        price_row(2, -1.0, 2, ts(2006, 5, 1), recorded=ts(2010, 3, 1)),
        price_row(5, 30.0, 1, ts(2006, 5, 1), recorded=ts(2010, 4, 1)),
        price_row(5, 30.0, 1, ts(2006, 5, 1), recorded=ts(2010, 4, 1))]
    tables["payroll"] = [payroll_row(1, 1000.0, 5958, 200, "A", 2006, published=ts(2007, 2, 1)),
                         payroll_row(2, 1100.0, 5958, 200, "A", 2007, published=ts(2008, 2, 1))]
    return tables


def vintages_of(spark, tables) -> dict:
    t = frames(spark, tables)
    rows = vintages.growth_vintages(t["prices"], t["payroll"], *(t[name] for name in LISTS)).collect()
    return {(r["release_year"], r["year"]): (float(r["price"]), float(r["wage"]), r["price_ratio"]) for r in rows}


def test_each_release_knows_what_was_delivered_by_then(spark):
    got = vintages_of(spark, delivered_late())
    assert got == {
        (2007, 2006): (15.0, 1000.0, None),  # wages of 2006 appear in 2007
        (2008, 2006): (15.0, 1000.0, None), (2008, 2007): (18.0, 1100.0, 1.2),
        (2009, 2006): (15.0, 1000.0, None), (2009, 2007): (19.5, 1100.0, 1.3),
        (2010, 2006): (20.0, 1000.0, None), (2010, 2007): (19.5, 1100.0, 0.975)}


def test_later_rows_never_change_an_earlier_release(spark):
    tables = delivered_late()
    before = vintages_of(spark, tables | {"prices": tables["prices"][:5]})
    after = vintages_of(spark, tables)
    assert before == {k: v for k, v in after.items() if k[0] <= 2009}


def test_last_release_equals_the_growth_of_today(spark):
    tables = delivered_late()
    t = frames(spark, tables)
    prices = cleaning.clean_prices(cleaning.current_prices(t["prices"]), t["categories"])
    payroll = cleaning.clean_payroll(cleaning.current_payroll(t["payroll"]), t["industries"], t["value_types"],
                                     t["calculations"])
    today = questions.yearly_growth(wage_price_mart(annual_wages(payroll, t["industries"]),
                                                    annual_prices(prices, t["categories"]))).collect()
    last = {year: v for (release, year), v in vintages_of(spark, tables).items() if release == 2010}
    assert last == {r["year"]: (float(r["price"]), float(r["wage"]), r["price_ratio"]) for r in today}


def test_no_deliveries_give_no_releases(spark):
    assert vintages_of(spark, golden_tables() | {"prices": [], "payroll": []}) == {}


def test_every_delivered_row_is_accounted_for_once(spark):
    t = frames(spark, delivered_late())
    rows = quality.delivery_reconciliation(t["prices"], t["payroll"], *(t[name] for name in LISTS)).collect()
    got = {(r["feed"], r["delivery_month"]): tuple(r)[2:] for r in rows}
    day = dt.date
    assert got == {  # raw, repeated, superseded, quarantined, clean
        ("prices", day(2006, 5, 1)): (2, 0, 1, 0, 1), ("prices", day(2007, 5, 1)): (2, 0, 1, 0, 1),
        ("prices", day(2009, 3, 1)): (1, 0, 0, 0, 1), ("prices", day(2010, 3, 1)): (1, 0, 0, 1, 0),
        ("prices", day(2010, 4, 1)): (2, 1, 0, 0, 1),
        ("payroll", day(2007, 2, 1)): (1, 0, 0, 0, 1), ("payroll", day(2008, 2, 1)): (1, 0, 0, 0, 1)}


def test_catalog_is_read_by_a_second_session_and_leaves_own_names_alone(spark, scratch):
    root = write_tables(spark, scratch, golden_tables())
    spark.range(1).createOrReplaceTempView("mart")
    spark.range(2).createOrReplaceTempView("growth_gaps")
    first = {tuple(r) for r in jobs.analysis_catalog(spark, root).collect()}
    assert len(first) == 13
    assert ("mart", "table", 18, 2006, 2008) in first and ("growth_gap_alerts", "view", 3, 2008, 2008) in first
    assert {tuple(r) for r in jobs.analysis_catalog(spark, root).collect()} == first
    assert spark.table("mart").count() == 1 and spark.table("growth_gaps").count() == 2

    other = spark.newSession()
    catalog = jobs.open_catalog(other, root)
    assert {tuple(r) for r in catalog.summary().collect()} == first
    assert other.sql(f"SELECT * FROM {catalog.sql_name('mart')}").count() == 18
    assert not other.catalog.tableExists("mart")
    with pytest.raises(KeyError):
        catalog.read("martt")
    for name in ("mart", "growth_gaps"):
        spark.catalog.dropTempView(name)


def test_catalog_counts_equal_the_queries_of_the_same_name(spark, odd_root):
    counts = {r["relation"]: r["n_rows"] for r in jobs.analysis_catalog(spark, odd_root).collect()}
    for name in ("growth_gaps", "prices_in_years", "wage_changes"):
        assert counts[name] == getattr(jobs, name)(spark, odd_root).count()
