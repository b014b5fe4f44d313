"""Small hand-built input tables with results that can be checked by hand.

All rows are invented for the tests.  Timestamps are UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from panelytics.sources.schemas import SCHEMAS

UTC = dt.timezone.utc
WAGE_LABEL = "Průměrná hrubá mzda na zaměstnance"


def ts(y: int, m: int = 1, d: int = 1, h: int = 0) -> dt.datetime:
    return dt.datetime(y, m, d, h, tzinfo=UTC)


WEEK_END = "six days after the start"


def price_row(i, value, code, start, end=WEEK_END, region=None, recorded=None, note=None):
    """A price observation; ``end`` defaults to six days after ``start`` (``None`` means missing)."""
    end = start + dt.timedelta(days=6) if end == WEEK_END else end
    recorded = recorded if recorded is not None else start + dt.timedelta(days=9)
    return (i, value, code, start, end, region, recorded, note)


def payroll_row(i, value, vtype, calc, branch, year, quarter=1, region=None, published=None,
                unit=11):
    published = published if published is not None else ts(year + 1, 2, 1)
    return (i, value, vtype, unit, calc, branch, year, quarter, region, published)


def golden_tables() -> dict[str, list[tuple]]:
    """Three years, two industries, three products, two countries."""
    payroll, pid = [], 0

    def add(value, vtype, calc, branch, year):
        nonlocal pid
        pid += 1
        payroll.append(payroll_row(pid, value, vtype, calc, branch, year))

    for v in (19000.0, 21000.0):
        add(v, 5958, 200, "A", 2006)
    add(22000.0, 5958, 200, "A", 2007)
    add(21000.0, 5958, 200, "A", 2008)
    add(10000.0, 5958, 200, "B", 2006)
    add(11000.0, 5958, 200, "B", 2007)
    add(None, 5958, 200, "B", 2007)
    add(12000.0, 5958, 200, "B", 2008)
    add(17000.0, 5958, 100, "A", 2006)
    add(50.0, 4206, 200, "A", 2006)
    add(99999.0, 5958, 200, None, 2006)

    prices, qid = [], 0
    series = {1: {2006: [15.00, 17.00], 2007: [16.80], 2008: [21.00]},
              2: {2006: [14.00], 2007: [14.70], 2008: [16.17]},
              3: {2006: [20.00], 2007: [18.00], 2008: [18.00]}}
    for code, years in series.items():
        for year, values in years.items():
            for v in values:
                qid += 1
                prices.append(price_row(qid, v, code, ts(year, 6, 1)))

    economies = [("Alfa", y, g, 10.0, 25.0, None, None)
                 for y, g in ((2006, 100.0), (2007, 110.0), (2008, 132.0), (2009, 99.0))]
    economies.append(("Beta", 2006, 500.0, 10.0, 25.0, None, None))
    return {
        "industries": [("A", "Mining"), ("B", "Retail")],
        "value_types": [(5958, WAGE_LABEL), (4206, "head count")],
        "calculations": [(100, "physical"), (200, "full-time equivalent")],
        "categories": [(1, "Bread", 1.0, "kg"), (2, "Milk", 1.0, "l"), (3, "Sugar", 1.0, "kg")],
        "countries": [("Alfa", "ALF", "Europe", None), ("Beta", "BET", "Asia", None)],
        "economies": economies,
        "payroll": payroll,
        "prices": prices,
    }


def write_tables(spark: SparkSession, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table as ``<root>/<name>.parquet`` with its declared schema."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def frames(spark: SparkSession, tables: dict[str, list[tuple]]) -> dict:
    return {name: spark.createDataFrame(tables.get(name, []), schema)
            for name, schema in SCHEMAS.items()}
