"""Reference SQL (DuckDB) for the yearly tables and marts in :mod:`panelytics.plans.marts`."""

from panelytics.plans.sql_parts import compose, exact_mean

ANNUAL_PRICES_SQL = compose(["annual_prices"], "SELECT * FROM annual_prices")

ANNUAL_WAGES_SQL = compose(["annual_wages"], "SELECT * FROM annual_wages")

WAGE_PRICE_MART_SQL = compose(["mart"], "SELECT * FROM mart")

MACRO_MART_SQL = compose(["macro"], "SELECT * FROM macro")

MACRO_GROWTH_MART_SQL = """
SELECT country, year, gdp, ((gdp - prev_gdp) / NULLIF(prev_gdp, 0)) * 100 AS gdp_pct, gini, population
FROM (
    SELECT e.country, e.year, e.gdp, e.gini, e.population, c.continent,
           lag(e.gdp) OVER (PARTITION BY e.country ORDER BY e.year) AS prev_gdp
    FROM economies e JOIN countries c ON e.country = c.country
)
WHERE continent = 'Europe' AND gdp IS NOT NULL
"""

WAGES_BY_LABEL_SQL = compose(["wages_by_label"], "SELECT * FROM wages_by_label")

WAGE_CHANGE_MART_SQL = compose(["product_prices", "wage_changes"], """
SELECT p.year, p.product, p.price, w.industry, w.wage, w.prev_wage, w.wage_diff
FROM product_prices p JOIN wage_changes w ON p.year = w.year""")

REGIONAL_ANNUAL_PRICES_SQL = compose(["clean_prices"], f"""
SELECT p.price_year AS year, p.region_code, c.name AS product, c.price_value AS pack_size,
       c.price_unit AS unit, {exact_mean('p.value')} AS price, count(*) AS n_obs
FROM clean_prices p JOIN categories c ON p.category_code = c.code
GROUP BY p.price_year, p.region_code, c.name, c.price_value, c.price_unit""")

QUARTERLY_WAGES_SQL = compose(["clean_payroll"], f"""
SELECT w.payroll_year AS year, w.payroll_quarter AS quarter, i.name AS industry,
       {exact_mean('w.value')} AS wage, count(w.value) AS n_obs
FROM clean_payroll w JOIN industries i ON w.industry_branch_code = i.code
WHERE w.value_type_code = 5958 AND w.calculation_code = 200
GROUP BY w.payroll_year, w.payroll_quarter, i.name""")

ANNUAL_HEADCOUNTS_SQL = compose(["clean_payroll"], f"""
SELECT w.payroll_year AS year, i.name AS industry, w.calculation_code AS calculation,
       {exact_mean('w.value')} AS headcount, count(*) AS n_obs
FROM clean_payroll w JOIN industries i ON w.industry_branch_code = i.code
WHERE w.value_type_code = 4206
GROUP BY w.payroll_year, i.name, w.calculation_code""")
