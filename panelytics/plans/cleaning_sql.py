"""Reference SQL (DuckDB) for the cleaning and ingestion jobs in :mod:`panelytics.plans.cleaning`."""

from panelytics.plans.sql_parts import compose, utc_year

CURRENT_PRICES_SQL = compose(["current_prices"], "SELECT * FROM current_prices")

CURRENT_PAYROLL_SQL = compose(["current_payroll"], "SELECT * FROM current_payroll")

CLEAN_PRICES_SQL = compose(["clean_prices"], "SELECT * FROM clean_prices")

QUARANTINED_PRICES_SQL = compose(["labelled_prices"],
                                 "SELECT * FROM labelled_prices WHERE reason IS NOT NULL")

CLEAN_PAYROLL_SQL = compose(["clean_payroll"], "SELECT * FROM clean_payroll")

QUARANTINED_PAYROLL_SQL = compose(["labelled_payroll"],
                                  "SELECT * FROM labelled_payroll WHERE reason IS NOT NULL")

PRICE_OBSERVATIONS_SQL = compose(["observations"], "SELECT * FROM observations")

CROSS_YEAR_AUDIT_SQL = compose(["observations", "clean_prices"], f"""
SELECT o.*, {utc_year('p.date_to')} AS end_year
FROM observations o JOIN clean_prices p ON o.id = p.id
WHERE {utc_year('p.date_to')} <> {utc_year('p.date_from')}""")

UNKNOWN_CODE_REPORT_SQL = """
SELECT 'prices.category_code' AS source_column, CAST(category_code AS VARCHAR) AS code,
       count(*) AS row_count
FROM prices
WHERE category_code IS NOT NULL AND category_code NOT IN (SELECT code FROM categories WHERE code IS NOT NULL)
GROUP BY category_code
UNION ALL
SELECT 'payroll.industry_branch_code', industry_branch_code, count(*)
FROM payroll
WHERE industry_branch_code IS NOT NULL
  AND industry_branch_code NOT IN (SELECT code FROM industries WHERE code IS NOT NULL)
GROUP BY industry_branch_code
UNION ALL
SELECT 'payroll.value_type_code', CAST(value_type_code AS VARCHAR), count(*)
FROM payroll
WHERE value_type_code IS NOT NULL
  AND value_type_code NOT IN (SELECT code FROM value_types WHERE code IS NOT NULL)
GROUP BY value_type_code
UNION ALL
SELECT 'payroll.calculation_code', CAST(calculation_code AS VARCHAR), count(*)
FROM payroll
WHERE calculation_code IS NOT NULL
  AND calculation_code NOT IN (SELECT code FROM calculations WHERE code IS NOT NULL)
GROUP BY calculation_code
"""

ECONOMY_ISSUES_SQL = """
SELECT DISTINCT country, year, issue FROM (
    SELECT country, year, 'null_gdp' AS issue FROM economies WHERE gdp IS NULL
    UNION ALL
    SELECT country, year, 'null_population' FROM economies WHERE population IS NULL
    UNION ALL
    SELECT country, year, 'zero_population' FROM economies WHERE population = 0
    UNION ALL
    SELECT country, year, 'unknown_country' FROM economies
    WHERE country IS NULL OR country NOT IN (SELECT country FROM countries WHERE country IS NOT NULL)
)
"""
