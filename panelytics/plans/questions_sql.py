"""Reference SQL (DuckDB) for the five research questions in :mod:`panelytics.plans.questions`."""

from panelytics.plans.sql_parts import compose, exact_mean, ratio, whole_units

WAGE_DECLINE_COUNTS_SQL = compose(["mart"], """
SELECT industry, count(*) AS decline_years
FROM (SELECT industry, year, wage, lag(wage) OVER (PARTITION BY industry ORDER BY year) AS prev_wage
      FROM (SELECT DISTINCT industry, year, wage FROM mart))
WHERE wage < prev_wage
GROUP BY industry""")

_PURCHASING = f"""
SELECT p.year, p.product, p.pack_size, p.unit, {whole_units('w.mean_wage', 'p.price')} AS units
FROM (SELECT DISTINCT year, product, pack_size, unit, price FROM mart
      WHERE product IN ('Chléb konzumní kmínový', 'Mléko polotučné pasterované')) p
JOIN (SELECT year, {exact_mean('wage')} AS mean_wage
      FROM (SELECT DISTINCT year, industry, wage FROM mart) GROUP BY year) w
  ON p.year = w.year"""

PURCHASING_POWER_SQL = compose(["mart"], _PURCHASING)

PURCHASING_POWER_ENDPOINTS_SQL = compose(["mart"], f"""
SELECT * FROM ({_PURCHASING})
WHERE year = (SELECT min(year) FROM mart) OR year = (SELECT max(year) FROM mart)""")

SLOWEST_PRICE_GROWTH_SQL = compose(["product_mean_ratios"], """
SELECT product, mean_ratio FROM product_mean_ratios
WHERE mean_ratio IS NOT NULL
ORDER BY mean_ratio ASC, product ASC LIMIT 1""")

SLOWEST_PRICE_RISE_SQL = compose(["product_mean_ratios"], """
SELECT product, mean_ratio FROM product_mean_ratios
WHERE mean_ratio > 1
ORDER BY mean_ratio ASC, product ASC LIMIT 1""")

PRICE_GROWTH_RANKING_SQL = compose(["product_mean_ratios"], """
SELECT product, mean_ratio, n_ratios, CAST(rank() OVER (ORDER BY mean_ratio) AS INTEGER) AS growth_rank
FROM product_mean_ratios WHERE mean_ratio IS NOT NULL""")

YEARLY_GROWTH_SQL = compose(["yearly_growth"], "SELECT * FROM yearly_growth")

_REGIMES = """
SELECT *,
    CASE WHEN prev_price > 0 AND prev_wage > 0 AND wage > 0 THEN price_ratio / wage_ratio END
        AS relative_growth,
    CASE WHEN prev_price > 0 AND prev_wage > 0 AND wage > 0 AND price * prev_wage < prev_price * wage
             THEN 'wages_faster'
         WHEN prev_price > 0 AND prev_wage > 0 AND wage > 0 AND price * prev_wage = prev_price * wage
             THEN 'equal'
         WHEN prev_price > 0 AND prev_wage > 0 AND wage > 0
              AND price * prev_wage * 10 > prev_price * wage * 11
             THEN 'prices_much_faster'
         ELSE 'prices_faster' END AS regime
FROM yearly_growth WHERE prev_price IS NOT NULL"""

GROWTH_REGIMES_SQL = compose(["yearly_growth"], _REGIMES)

PRICE_SURGE_YEARS_SQL = compose(["yearly_growth"],
                                f"SELECT * FROM ({_REGIMES}) WHERE regime = 'prices_much_faster'")

_GDP_FORWARD = f"""
SELECT country, year, gdp, next_gdp, {ratio('next_gdp', 'gdp')} AS next_gdp_ratio,
       population, gdp_per_capita
FROM (SELECT *, lead(gdp) OVER (ORDER BY year) AS next_gdp
      FROM macro WHERE country = 'Czech Republic' AND gdp IS NOT NULL)"""

GDP_FORWARD_GROWTH_SQL = compose(["macro"], _GDP_FORWARD)

GDP_GROWTH_ALIGNMENT_SQL = compose(["macro", "yearly_growth"], f"""
SELECT g.year, g.next_gdp_ratio, y.price_ratio, y.wage_ratio
FROM ({_GDP_FORWARD}) g JOIN yearly_growth y ON g.year = y.year
WHERE y.price_ratio IS NOT NULL""")

GDP_RESPONSE_ALIGNMENT_SQL = compose(["macro", "yearly_growth"], f"""
SELECT g.year, l.response_lag, g.gdp_ratio, y.year AS response_year, y.price_ratio, y.wage_ratio
FROM (SELECT year, {ratio('gdp', 'prev_gdp')} AS gdp_ratio
      FROM (SELECT year, gdp, lag(gdp) OVER (ORDER BY year) AS prev_gdp
            FROM macro WHERE country = 'Czech Republic' AND gdp IS NOT NULL)) g
CROSS JOIN (VALUES (0), (1)) AS l(response_lag)
JOIN yearly_growth y ON y.year = g.year + l.response_lag
WHERE g.gdp_ratio IS NOT NULL AND y.price_ratio IS NOT NULL""")

REAL_WAGE_INDEX_SQL = compose(["yearly_growth"], """
SELECT year, wage_index, price_index, wage_index / NULLIF(price_index, 0) * 100 AS real_wage_index
FROM (SELECT year,
             CAST(wage AS DOUBLE) / NULLIF(CAST(first_value(wage) OVER (ORDER BY year) AS DOUBLE), 0) * 100
                 AS wage_index,
             CAST(price AS DOUBLE) / NULLIF(CAST(first_value(price) OVER (ORDER BY year) AS DOUBLE), 0) * 100
                 AS price_index
      FROM yearly_growth)""")
