"""Helpers for checking a Spark result against reference SQL run in DuckDB.

Results are compared as multisets of rows: decimals, integers, strings and
timestamps must match exactly, doubles to a relative 1e-9 (summation order
differs between engines).
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame

TABLES = ["prices", "payroll", "industries", "value_types", "calculations", "categories",
          "countries", "economies"]


def duckdb_rows(root: str, sql: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in a fresh DuckDB connection with the tables of ``root`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", value)
    if isinstance(value, Decimal):
        return ("d", value.normalize() if value == value else value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    return ("o", value)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            out.append(("f", round(n[1], 6)))
        elif v is None:
            out.append(("", ""))
        else:
            out.append((n[0], str(n[1])))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" or nb[0] == "f":
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-12)
    if na[0] in ("d", "i") and nb[0] in ("d", "i"):
        return Decimal(str(a)) == Decimal(str(b))
    return na[1] == nb[1]


def compare(df: DataFrame, expected_cols: list[str], expected_rows: list[tuple],
            ordered: bool = False) -> list[str]:
    """Differences between a Spark result and expected rows (empty when they agree)."""
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in expected_cols]:
        problems.append(f"columns {df.columns} != {expected_cols}")
        return problems
    got = [tuple(r) for r in df.collect()]
    if len(got) != len(expected_rows):
        problems.append(f"row count {len(got)} != {len(expected_rows)}")
    if not ordered:
        got = sorted(got, key=_key)
        expected_rows = sorted(expected_rows, key=_key)
    for i, (g, e) in enumerate(zip(got, expected_rows)):
        if not all(_same(a, b) for a, b in zip(g, e)):
            problems.append(f"row {i}: {g} != {e}")
            if len(problems) > 5:
                break
    return problems
