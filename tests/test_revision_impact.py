"""Yearly means from first-delivered versus current price versions, on invented deliveries."""

from __future__ import annotations

from decimal import Decimal

from panelytics.plans import quality
from tests.fixtures import frames, golden_tables, price_row, ts

D = Decimal


def test_price_revision_impact(spark):
    t0, t1 = ts(2006, 7, 1), ts(2006, 8, 1)
    prices = [
        # id 1: revised from 10.00 to 12.00
        price_row(1, 10.00, 1, ts(2006, 3, 1), recorded=t0),
        price_row(1, 12.00, 1, ts(2006, 3, 1), recorded=t1),
        # id 2: an exact re-send
        price_row(2, 20.00, 1, ts(2006, 3, 1), recorded=t0),
        price_row(2, 20.00, 1, ts(2006, 3, 1), recorded=t0),
        # id 3: first delivered with an invalid value, then corrected
        price_row(3, -1.00, 1, ts(2006, 3, 1), recorded=t0),
        price_row(3, 30.00, 1, ts(2006, 3, 1), recorded=t1),
        # id 4: the revision moves the observation into the next year, same value
        price_row(4, 5.00, 2, ts(2006, 12, 1), recorded=t0),
        price_row(4, 5.00, 2, ts(2007, 1, 5), recorded=ts(2007, 2, 1)),
        # id 5: two versions delivered at the same moment; the smaller counts as first
        price_row(5, 8.00, 2, ts(2007, 3, 1), recorded=ts(2007, 4, 1)),
        price_row(5, 7.00, 2, ts(2007, 3, 1), recorded=ts(2007, 4, 1)),
    ]
    tables = dict(golden_tables(), prices=prices)
    f = frames(spark, tables)
    got = {(r["year"], r["product"]): (r["first_price"], r["current_price"], r["price_change"],
                                       r["revised_ids"])
           for r in quality.price_revision_impact(f["prices"], f["categories"]).collect()}
    assert got == {
        (2006, "Bread"): (D("15.00"), D("20.67"), D("5.67"), 2),
        (2006, "Milk"): (D("5.00"), None, None, 0),
        (2007, "Milk"): (D("7.00"), D("6.50"), D("-0.50"), 1),
    }
