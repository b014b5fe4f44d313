"""Building blocks of the reference SQL (DuckDB dialect) that states what queries return.

Each query module has a sibling ``*_sql.py`` module with one constant per
query; tests run those statements in DuckDB over the same Parquet tables and
compare the results with the Spark jobs.  The statements are written
independently of the Spark code: window functions instead of struct maxima,
``NOT IN`` instead of joins, and exact integer arithmetic on cents where
DuckDB would otherwise divide decimals in floating point.

The common steps (current versions, validation, yearly means) are defined
once here as named CTEs; :func:`compose` assembles the ones a statement needs.
"""

from __future__ import annotations


def exact_mean(expr: str, places: int = 2) -> str:
    """Exact mean of 2-place decimals, rounded half away from zero, as DECIMAL(18,2).

    Works on integer cents: with sum ``S`` and count ``n``, the mean in units
    of ``10^-places`` is ``sign(S) * ((2|S| + d) // 2d)`` with ``d = n * 10^(2-places)``.
    """
    cents = f"CAST(sum(CAST({expr} AS DECIMAL(18,2))) * 100 AS HUGEINT)"
    d = f"(count({expr}) * {10 ** (2 - places)})"
    q = f"(sign({cents}) * ((2 * abs({cents}) + {d}) // (2 * {d})))"
    if places == 2:
        return f"CAST(CAST({q} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"
    return f"CAST({q} AS DECIMAL(18,2))"


def cents(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(18,2)) * 100 AS HUGEINT)"


def pct_change(cur: str, prev: str) -> str:
    """Exact ``(cur - prev) / prev * 100`` rounded half away from zero to 2 places; NULL if prev is 0."""
    n = f"(({cents(cur)} - {cents(prev)}) * 10000)"
    d = cents(prev)
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    return (f"CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST(CAST({q} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END")


def ratio(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0))"


def whole_units(budget: str, price: str) -> str:
    """``floor(budget / price)`` on non-negative 2-place decimals, NULL when price is 0."""
    return (f"CASE WHEN {cents(price)} = 0 THEN NULL ELSE "
            f"CAST(({cents(budget)} // {cents(price)}) AS BIGINT) END")


def utc_year(ts: str) -> str:
    return f"CAST(year({ts} AT TIME ZONE 'UTC') AS INTEGER)"


_PRICE_COLS = "id, value, category_code, date_from, date_to, region_code, recorded_at, note"
_PAYROLL_COLS = ("id, value, value_type_code, unit_code, calculation_code, industry_branch_code, "
                 "payroll_year, payroll_quarter, region_code, published_at")

# name -> (dependencies, body)
CTES: dict[str, tuple[tuple[str, ...], str]] = {
    "current_prices": ((), f"""
        SELECT {_PRICE_COLS} FROM (
            SELECT *, row_number() OVER (
                PARTITION BY id ORDER BY recorded_at DESC, value DESC NULLS LAST,
                date_from DESC NULLS LAST, date_to DESC NULLS LAST,
                category_code DESC NULLS LAST, region_code DESC NULLS LAST,
                note DESC NULLS LAST) AS rn
            FROM prices) WHERE rn = 1"""),
    "labelled_prices": (("current_prices",), f"""
        SELECT {_PRICE_COLS},
            CASE WHEN value IS NULL THEN 'null_value'
                 WHEN value <= 0 THEN 'non_positive_value'
                 WHEN date_to IS NULL THEN 'null_end'
                 WHEN date_to < date_from THEN 'end_before_start'
                 WHEN category_code IS NULL
                      OR category_code NOT IN (SELECT code FROM categories WHERE code IS NOT NULL)
                      THEN 'unknown_category'
            END AS reason
        FROM current_prices"""),
    "clean_prices": (("labelled_prices",), f"""
        SELECT {_PRICE_COLS}, {utc_year('date_from')} AS price_year
        FROM labelled_prices WHERE reason IS NULL"""),
    "current_payroll": ((), f"""
        SELECT {_PAYROLL_COLS} FROM (
            SELECT *, row_number() OVER (
                PARTITION BY id ORDER BY published_at DESC, value DESC NULLS LAST,
                payroll_year DESC NULLS LAST, payroll_quarter DESC NULLS LAST,
                value_type_code DESC NULLS LAST, unit_code DESC NULLS LAST,
                calculation_code DESC NULLS LAST, industry_branch_code DESC NULLS LAST,
                region_code DESC NULLS LAST) AS rn
            FROM payroll) WHERE rn = 1"""),
    "labelled_payroll": (("current_payroll",), f"""
        SELECT {_PAYROLL_COLS},
            CASE WHEN value IS NULL THEN 'null_value'
                 WHEN value < 0 THEN 'negative_value'
                 WHEN value_type_code IS NULL
                      OR value_type_code NOT IN (SELECT code FROM value_types WHERE code IS NOT NULL)
                      THEN 'unknown_value_type'
                 WHEN calculation_code IS NULL
                      OR calculation_code NOT IN (SELECT code FROM calculations WHERE code IS NOT NULL)
                      THEN 'unknown_calculation'
                 WHEN payroll_quarter IS NULL OR payroll_quarter NOT BETWEEN 1 AND 4 THEN 'bad_quarter'
                 WHEN industry_branch_code IS NOT NULL
                      AND industry_branch_code NOT IN (SELECT code FROM industries WHERE code IS NOT NULL)
                      THEN 'unknown_industry'
            END AS reason
        FROM current_payroll"""),
    "clean_payroll": (("labelled_payroll",), f"""
        SELECT {_PAYROLL_COLS} FROM labelled_payroll WHERE reason IS NULL"""),
    "observations": (("clean_prices",), """
        SELECT p.id, p.price_year AS year, c.name AS product, c.price_value AS pack_size,
               c.price_unit AS unit, CAST(round(CAST(p.value AS DECIMAL(20,6)), 2) AS DECIMAL(18,2)) AS price
        FROM clean_prices p JOIN categories c ON p.category_code = c.code"""),
    "annual_prices": (("clean_prices",), f"""
        SELECT p.price_year AS year, c.name AS product, c.price_value AS pack_size,
               c.price_unit AS unit, {exact_mean('p.value')} AS price
        FROM clean_prices p JOIN categories c ON p.category_code = c.code
        GROUP BY p.price_year, c.name, c.price_value, c.price_unit"""),
    "annual_wages": (("clean_payroll",), f"""
        SELECT w.payroll_year AS year, i.name AS industry, {exact_mean('w.value')} AS wage
        FROM clean_payroll w JOIN industries i ON w.industry_branch_code = i.code
        WHERE w.value_type_code = 5958 AND w.calculation_code = 200
        GROUP BY w.payroll_year, i.name"""),
    "mart": (("annual_prices", "annual_wages"), """
        SELECT w.year, w.industry, w.wage, p.product, p.price, p.pack_size, p.unit
        FROM annual_wages w JOIN annual_prices p ON w.year = p.year"""),
    "macro": ((), f"""
        SELECT e.country, e.year, e.gdp, e.population, {ratio('e.gdp', 'e.population')} AS gdp_per_capita
        FROM economies e
        WHERE e.country IN (SELECT country FROM countries WHERE continent = 'Europe')"""),
    "mart_year_means": (("mart",), f"""
        SELECT y.year, y.price, w.wage FROM
            (SELECT year, {exact_mean('price')} AS price
             FROM (SELECT DISTINCT year, product, pack_size, unit, price FROM mart) GROUP BY year) y
        JOIN (SELECT year, {exact_mean('wage')} AS wage
              FROM (SELECT DISTINCT year, industry, wage FROM mart) GROUP BY year) w
          ON y.year = w.year"""),
    "yearly_growth": (("mart_year_means",), f"""
        SELECT year, price, prev_price, {ratio('price', 'prev_price')} AS price_ratio,
               wage, prev_wage, {ratio('wage', 'prev_wage')} AS wage_ratio
        FROM (SELECT *, lag(price) OVER (ORDER BY year) AS prev_price,
                        lag(wage) OVER (ORDER BY year) AS prev_wage
              FROM mart_year_means)"""),
    "product_mean_ratios": (("mart",), """
        SELECT product, avg(ratio) AS mean_ratio, count(ratio) AS n_ratios,
               stddev_pop(ratio) AS std_ratio
        FROM (SELECT product, year, level / NULLIF(prev_level, 0) AS ratio, prev_level
              FROM (SELECT product, year, level,
                           lag(level) OVER (PARTITION BY product ORDER BY year) AS prev_level
                    FROM (SELECT product, year, CAST(sum(price) AS DOUBLE) / count(price) AS level
                          FROM (SELECT DISTINCT year, product, pack_size, unit, price FROM mart)
                          GROUP BY product, year)))
        WHERE prev_level IS NOT NULL
        GROUP BY product"""),
    "wages_by_label": (("clean_payroll",), f"""
        SELECT w.payroll_year AS year, i.name AS industry, {exact_mean('w.value', 0)} AS wage
        FROM clean_payroll w
        JOIN industries i ON w.industry_branch_code = i.code
        JOIN value_types v ON w.value_type_code = v.code
        WHERE v.name = 'Průměrná hrubá mzda na zaměstnance'
        GROUP BY w.payroll_year, i.name"""),
    "wage_changes": (("wages_by_label",), """
        SELECT year, industry, wage, prev_wage, CAST(wage - prev_wage AS DECIMAL(18,2)) AS wage_diff
        FROM (SELECT *, lag(wage) OVER (PARTITION BY industry ORDER BY year) AS prev_wage
              FROM wages_by_label)"""),
    "product_prices": (("observations",), f"""
        SELECT year, product, {exact_mean('price')} AS price FROM observations GROUP BY year, product"""),
    "wage_growth_pct": (("wage_changes",), f"""
        SELECT year, industry, wage, prev_wage, {pct_change('wage', 'prev_wage')} AS wage_pct
        FROM wage_changes WHERE prev_wage IS NOT NULL"""),
    "price_growth_pct": (("product_prices",), f"""
        SELECT year, product, price, prev_price, {pct_change('price', 'prev_price')} AS price_pct
        FROM (SELECT *, lag(price) OVER (PARTITION BY product ORDER BY year) AS prev_price
              FROM product_prices)
        WHERE prev_price IS NOT NULL"""),
    "growth_gaps": (("wage_growth_pct", "price_growth_pct"), """
        SELECT w.year, w.industry, w.wage, w.prev_wage, w.wage_pct, p.product, p.price,
               p.prev_price, p.price_pct, CAST(p.price_pct - w.wage_pct AS DECIMAL(18,2)) AS gap_pp
        FROM wage_growth_pct w JOIN price_growth_pct p ON w.year = p.year"""),
}


def _order(names: tuple[str, ...]) -> list[str]:
    seen: list[str] = []

    def visit(name: str) -> None:
        if name in seen:
            return
        for dep in CTES[name][0]:
            visit(dep)
        seen.append(name)

    for n in names:
        visit(n)
    return seen


def compose(ctes: tuple[str, ...] | list[str], query: str) -> str:
    """``WITH`` the named CTEs (and their dependencies, in order) followed by ``query``."""
    ordered = _order(tuple(ctes))
    parts = ",\n".join(f"{name} AS ({CTES[name][1]}\n)" for name in ordered)
    return f"WITH {parts}\n{query}"
