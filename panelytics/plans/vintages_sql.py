"""Reference SQL (DuckDB) for :mod:`panelytics.plans.vintages`.

The statement repeats the whole computation for every release year over the rows
known by then, instead of adding and taking away versions.
"""

from panelytics.plans.sql_parts import exact_mean, ratio, utc_year

GROWTH_VINTAGES_SQL = f"""
WITH bounds AS (
    SELECT min(y) AS first_year, max(y) AS last_year
    FROM (SELECT {utc_year('recorded_at')} AS y FROM prices
          UNION ALL SELECT {utc_year('published_at')} FROM payroll)),
releases AS (SELECT CAST(unnest(range(first_year, last_year + 1)) AS INTEGER) AS release_year FROM bounds),
known_prices AS (
    SELECT * FROM (
        SELECT r.release_year, p.*, row_number() OVER (
            PARTITION BY r.release_year, id ORDER BY recorded_at DESC, value DESC NULLS LAST,
            date_from DESC NULLS LAST, date_to DESC NULLS LAST, category_code DESC NULLS LAST) AS rn
        FROM releases r JOIN prices p ON {utc_year('p.recorded_at')} <= r.release_year)
    WHERE rn = 1 AND value > 0 AND date_to >= date_from),
known_payroll AS (
    SELECT * FROM (
        SELECT r.release_year, p.*, row_number() OVER (
            PARTITION BY r.release_year, id ORDER BY published_at DESC, value DESC NULLS LAST,
            payroll_year DESC NULLS LAST, payroll_quarter DESC NULLS LAST, value_type_code DESC NULLS LAST,
            unit_code DESC NULLS LAST, calculation_code DESC NULLS LAST,
            industry_branch_code DESC NULLS LAST) AS rn
        FROM releases r JOIN payroll p ON {utc_year('p.published_at')} <= r.release_year)
    WHERE rn = 1 AND value >= 0 AND payroll_quarter BETWEEN 1 AND 4
      AND value_type_code IN (SELECT code FROM value_types)
      AND calculation_code IN (SELECT code FROM calculations)),
pack_prices AS (
    SELECT release_year, {utc_year('date_from')} AS year, c.name, c.price_value, c.price_unit,
           {exact_mean('p.value')} AS price
    FROM known_prices p JOIN categories c ON p.category_code = c.code
    GROUP BY ALL),
industry_wages AS (
    SELECT release_year, payroll_year AS year, i.name, {exact_mean('w.value')} AS wage
    FROM known_payroll w JOIN industries i ON w.industry_branch_code = i.code
    WHERE value_type_code = 5958 AND calculation_code = 200
    GROUP BY ALL),
yearly AS (
    SELECT p.release_year, p.year, p.price, w.wage
    FROM (SELECT release_year, year, {exact_mean('price')} AS price FROM pack_prices GROUP BY ALL) p
    JOIN (SELECT release_year, year, {exact_mean('wage')} AS wage FROM industry_wages GROUP BY ALL) w
      ON p.release_year = w.release_year AND p.year = w.year)
SELECT release_year, year, price, wage,
       {ratio('price', 'lag(price) OVER (PARTITION BY release_year ORDER BY year)')} AS price_ratio,
       {ratio('wage', 'lag(wage) OVER (PARTITION BY release_year ORDER BY year)')} AS wage_ratio
FROM yearly"""
