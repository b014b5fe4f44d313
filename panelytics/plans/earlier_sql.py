"""Reference SQL (DuckDB) for the percent-change analyses in :mod:`panelytics.plans.earlier`."""

from panelytics.plans.sql_parts import compose, exact_mean, whole_units

WAGE_CHANGES_SQL = compose(["wage_changes"], "SELECT * FROM wage_changes")

WAGE_DECLINE_EVENTS_SQL = compose(["wage_changes"], """
SELECT * FROM wage_changes WHERE wage < prev_wage ORDER BY wage_diff ASC, year DESC""")

WAGES_IN_YEARS_SQL = compose(["wages_by_label"],
                             "SELECT * FROM wages_by_label WHERE year IN (2006, 2018)")

PERIOD_BOUNDS_SQL = compose(["observations"], """
SELECT CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year
FROM observations""")

PRICES_IN_YEARS_SQL = compose(["annual_prices"],
                              "SELECT * FROM annual_prices WHERE year IN (2006, 2018)")

PURCHASING_POWER_BY_INDUSTRY_SQL = compose(["annual_prices", "wages_by_label"], f"""
SELECT p.year, p.product, p.pack_size, p.unit, w.industry, w.wage,
       {whole_units('w.wage', 'p.price')} AS units
FROM annual_prices p JOIN wages_by_label w ON p.year = w.year
WHERE p.year IN (2006, 2018) AND (p.product ILIKE '%Chléb%' OR p.product ILIKE '%mléko%')""")

SLOWEST_PRICE_RISE_PCT_SQL = compose(["product_prices"], """
SELECT product, mean_pct FROM (
    SELECT product, CAST(round(avg(pct), 2) AS DECIMAL(18,2)) AS mean_pct
    FROM (SELECT product,
                 (CAST(price AS DOUBLE) - CAST(prev_price AS DOUBLE)) / NULLIF(CAST(prev_price AS DOUBLE), 0)
                     * 100 AS pct,
                 prev_price
          FROM (SELECT *, lag(price) OVER (PARTITION BY product ORDER BY year) AS prev_price
                FROM product_prices))
    WHERE prev_price IS NOT NULL
    GROUP BY product)
WHERE mean_pct > 0
ORDER BY mean_pct ASC, product ASC LIMIT 1""")

WAGE_GROWTH_PCT_SQL = compose(["wage_growth_pct"], "SELECT * FROM wage_growth_pct")

PRICE_GROWTH_PCT_SQL = compose(["price_growth_pct"], "SELECT * FROM price_growth_pct")

GROWTH_GAPS_SQL = compose(["growth_gaps"], "SELECT * FROM growth_gaps")

GROWTH_GAP_ALERTS_SQL = compose(["growth_gaps"], """
SELECT *, 'above_threshold' AS gap_label FROM growth_gaps WHERE gap_pp > 10""")

GDP_GROWTH_SUMMARY_SQL = compose(["growth_gaps"], f"""
SELECT year, gdp, wage, wage_pct, price, price_pct, next_gdp,
       CAST(round(CAST((next_gdp - gdp) / NULLIF(gdp, 0) * 100 AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))
           AS next_gdp_pct
FROM (
    SELECT *, lead(gdp) OVER (ORDER BY year) AS next_gdp
    FROM (SELECT e.year, e.gdp, {exact_mean('g.wage')} AS wage, {exact_mean('g.wage_pct')} AS wage_pct,
                 {exact_mean('g.price')} AS price, {exact_mean('g.price_pct')} AS price_pct
          FROM economies e JOIN growth_gaps g ON e.year = g.year
          WHERE e.country = 'Czech Republic'
          GROUP BY e.year, e.gdp))
WHERE next_gdp IS NOT NULL""")
