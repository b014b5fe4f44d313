"""Reference SQL (DuckDB) for the analyses in :mod:`panelytics.plans.analytics` with exact results.

The approximate statistics and the clustering have no entry here; their
tests check them against brute-force computations instead.
"""

from panelytics.plans.questions_sql import GDP_RESPONSE_ALIGNMENT_SQL
from panelytics.plans.sql_parts import compose, exact_mean, ratio, whole_units

_WEEK = "date_trunc('week', date_from AT TIME ZONE 'UTC')"

ROLLING_PRICE_MEAN_SQL = compose(["clean_prices"], f"""
SELECT category_code, week_start, weekly_mean,
       avg(weekly_mean) OVER w AS rolling_mean,
       CAST(count(weekly_mean) OVER w AS INTEGER) AS weeks_in_window
FROM (SELECT category_code, {_WEEK} AS week_start, avg(value) AS weekly_mean
      FROM clean_prices GROUP BY category_code, {_WEEK})
WINDOW w AS (PARTITION BY category_code ORDER BY week_start
             RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW)""")

FOOD_PRICE_INDEX_SQL = compose(["annual_prices"], """
SELECT t.year, 100 * exp(avg(ln(CAST(t.price AS DOUBLE) / CAST(b.price AS DOUBLE)))) AS price_index,
       count(*) AS n_products
FROM annual_prices t
JOIN annual_prices b
  ON b.year = (SELECT min(year) FROM annual_prices)
 AND t.product IS NOT DISTINCT FROM b.product
 AND t.pack_size IS NOT DISTINCT FROM b.pack_size
 AND t.unit IS NOT DISTINCT FROM b.unit
WHERE t.price > 0 AND b.price > 0
GROUP BY t.year""")

SEASONAL_PRICE_PROFILE_SQL = compose(["clean_prices"], """
SELECT category_code, month, avg(monthly / yearly) AS seasonal_factor, count(*) AS n_years
FROM (SELECT category_code, price_year, month, monthly,
             avg(monthly) OVER (PARTITION BY category_code, price_year) AS yearly
      FROM (SELECT category_code, price_year,
                   CAST(month(date_from AT TIME ZONE 'UTC') AS INTEGER) AS month,
                   avg(value) AS monthly
            FROM clean_prices GROUP BY ALL))
GROUP BY category_code, month""")

GDP_WAGE_CORRELATION_SQL = f"""
WITH alignment AS ({GDP_RESPONSE_ALIGNMENT_SQL}),
pairs AS (
    SELECT 'price' AS measure, response_lag, gdp_ratio AS x, price_ratio AS y FROM alignment
    UNION ALL
    SELECT 'wage', response_lag, gdp_ratio, wage_ratio FROM alignment)
SELECT m.measure, CAST(l.response_lag AS INTEGER) AS response_lag, count(y) AS n_years,
       CASE WHEN count(y) >= 3 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END
           AS correlation
FROM (VALUES ('price'), ('wage')) m(measure), (VALUES (0), (1)) l(response_lag)
LEFT JOIN (SELECT * FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL) p
  ON p.measure = m.measure AND p.response_lag = l.response_lag
GROUP BY m.measure, l.response_lag"""


def _trend(source: str, keys: str, value: str) -> str:
    return f"""
SELECT {keys}, count(*) AS n_years, regr_slope(y, x) AS slope,
       CAST(max(x) + 1 AS INTEGER) AS forecast_year,
       regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1) AS forecast,
       CASE WHEN max(y) > min(y) THEN regr_r2(y, x) END AS r2
FROM (SELECT {keys}, CAST(year AS DOUBLE) AS x, CAST({value} AS DOUBLE) AS y FROM {source})
GROUP BY {keys}
HAVING count(*) >= 3"""


REGIONAL_SEASONAL_PROFILE_SQL = compose(["clean_prices"], """
SELECT region_code, product, pack_size, unit, month, avg(monthly / yearly) AS seasonal_factor,
       count(*) AS n_years
FROM (SELECT *, avg(monthly) OVER (PARTITION BY region_code, product, pack_size, unit, price_year) AS yearly
      FROM (SELECT p.region_code, k.name AS product, k.price_value AS pack_size, k.price_unit AS unit,
                   p.price_year, CAST(month(p.date_from AT TIME ZONE 'UTC') AS INTEGER) AS month,
                   avg(p.value) AS monthly
            FROM clean_prices p JOIN categories k ON p.category_code = k.code
            GROUP BY ALL))
GROUP BY region_code, product, pack_size, unit, month""")

PRICE_TREND_FORECAST_SQL = compose(["annual_prices"],
                                   _trend("annual_prices", "product, pack_size, unit", "price"))

WAGE_TREND_FORECAST_SQL = compose(["annual_wages"], _trend("annual_wages", "industry", "wage"))

REGIONAL_PURCHASING_POWER_SQL = compose(["clean_prices", "clean_payroll"], f"""
SELECT p.year, p.region_code, p.product, p.pack_size, p.unit, w.wage, p.price,
       {whole_units('w.wage', 'p.price')} AS units
FROM (SELECT c.price_year AS year, c.region_code, k.name AS product, k.price_value AS pack_size,
             k.price_unit AS unit, {exact_mean('c.value')} AS price
      FROM clean_prices c JOIN categories k ON c.category_code = k.code
      WHERE c.region_code IS NOT NULL
      GROUP BY ALL) p
JOIN (SELECT payroll_year AS year, region_code, {exact_mean('value')} AS wage
      FROM clean_payroll
      WHERE value_type_code = 5958 AND calculation_code = 200 AND region_code IS NOT NULL
      GROUP BY ALL) w
  ON p.year = w.year AND p.region_code = w.region_code""")

HEADCOUNT_WEIGHTED_WAGES_SQL = compose(["clean_payroll", "annual_wages"], """
SELECT c.year, c.industry, c.weighted_wage, a.wage AS unweighted_wage, c.n_cells
FROM (SELECT payroll_year AS year, industry,
             sum(weight * wage) / sum(weight) AS weighted_wage, count(*) AS n_cells
      FROM (SELECT i.name AS industry, w.payroll_year, w.payroll_quarter, w.region_code,
                   avg(CASE WHEN w.value_type_code = 5958 THEN w.value END) AS wage,
                   avg(CASE WHEN w.value_type_code = 4206 THEN w.value END) AS weight
            FROM clean_payroll w JOIN industries i ON w.industry_branch_code = i.code
            WHERE w.calculation_code = 200
            GROUP BY ALL)
      WHERE wage IS NOT NULL AND weight > 0
      GROUP BY ALL) c
LEFT JOIN annual_wages a ON a.year = c.year AND a.industry = c.industry""")

FOOD_BASKET_COST_SQL = compose(["clean_prices", "annual_wages"], f"""
SELECT b.year, b.cost, m.mean_wage, {ratio('b.cost', 'm.mean_wage')} AS wage_share
FROM (SELECT year, CAST(sum(packs * price) AS DECIMAL(18,2)) AS cost
      FROM (SELECT p.price_year AS year, p.category_code, k.packs, {exact_mean('p.value')} AS price
            FROM clean_prices p
            JOIN (VALUES (114201, 4), (114401, 8), (111801, 1)) AS k(code, packs)
              ON p.category_code = k.code
            GROUP BY ALL)
      GROUP BY year HAVING count(*) = 3) b
LEFT JOIN (SELECT year, {exact_mean('wage')} AS mean_wage FROM annual_wages GROUP BY year) m
  ON b.year = m.year""")

INDUSTRY_WAGE_RANKING_SQL = compose(["annual_wages"], f"""
SELECT year, industry, wage, CAST(rank() OVER (PARTITION BY year ORDER BY wage DESC) AS INTEGER) AS wage_rank,
       {ratio('wage', 'max(wage) OVER (PARTITION BY year)')} AS share_of_top
FROM annual_wages""")

PRODUCT_NAME_SEARCH_SQL = compose(["clean_prices"], """
SELECT c.code, c.name, count(p.id) AS n_obs
FROM categories c LEFT JOIN clean_prices p ON p.category_code = c.code
WHERE contains(lower(c.name), lower('Chléb')) OR contains(lower(c.name), lower('mléko'))
GROUP BY c.code, c.name""")

COMPOUND_PRICE_GROWTH_SQL = compose(["annual_prices"], """
SELECT product, pack_size, unit, first_year, last_year, first_price, last_price,
       CASE WHEN first_price > 0 THEN
           pow(CAST(last_price AS DOUBLE) / CAST(first_price AS DOUBLE), 1.0 / (last_year - first_year)) - 1
       END AS cagr
FROM (SELECT product, pack_size, unit, min(year) AS first_year, max(year) AS last_year,
             arg_min(price, year) AS first_price, arg_max(price, year) AS last_price, count(*) AS n
      FROM annual_prices GROUP BY product, pack_size, unit)
WHERE n >= 2""")

WAGE_DECLINE_STREAKS_SQL = compose(["annual_wages"], """
SELECT industry, CAST(max(run) AS INTEGER) AS longest_streak,
       CAST(arg_max(run_end, run * 10000 + run_end) AS INTEGER) AS streak_end_year,
       CAST(sum(run) AS BIGINT) AS decline_years
FROM (SELECT industry, island, count(*) AS run, max(year) AS run_end
      FROM (SELECT industry, year, declined,
                   sum(CASE WHEN declined THEN 0 ELSE 1 END)
                       OVER (PARTITION BY industry ORDER BY year ROWS UNBOUNDED PRECEDING) AS island
            FROM (SELECT industry, year,
                         coalesce(wage < lag(wage) OVER (PARTITION BY industry ORDER BY year), false)
                             AS declined
                  FROM annual_wages))
      WHERE declined
      GROUP BY industry, island)
GROUP BY industry""")

WAGE_GAP_TO_AVERAGE_SQL = compose(["annual_wages"], f"""
SELECT a.year, a.industry, a.wage, m.mean_wage, CAST(a.wage - m.mean_wage AS DECIMAL(18,2)) AS gap,
       {ratio('a.wage', 'm.mean_wage')} AS relative_wage
FROM annual_wages a
JOIN (SELECT year, {exact_mean('wage')} AS mean_wage FROM annual_wages GROUP BY year) m
  ON a.year = m.year""")

MACRO_CONTINENT_SUMMARY_SQL = """
SELECT c.continent, e.year, sum(e.gdp) AS gdp, sum(e.population) AS population,
       sum(CASE WHEN e.gdp IS NOT NULL AND e.population > 0 THEN e.gdp END)
         / NULLIF(sum(CASE WHEN e.gdp IS NOT NULL AND e.population > 0 THEN e.population END), 0)
         AS gdp_per_capita,
       count(*) AS n_countries
FROM economies e JOIN countries c ON e.country = c.country
WHERE c.continent IS NOT NULL
GROUP BY c.continent, e.year"""

GDP_PER_CAPITA_RANKING_SQL = compose(["macro"], """
SELECT country, year, gdp_per_capita,
       CAST(rank() OVER (PARTITION BY year ORDER BY gdp_per_capita DESC) AS INTEGER) AS gdp_rank
FROM macro WHERE gdp_per_capita IS NOT NULL""")

GDP_GAP_FILL_SQL = """
SELECT country, year,
       CASE WHEN gdp IS NULL AND py IS NOT NULL AND ny IS NOT NULL
            THEN pg + (ng - pg) * CAST(year - py AS DOUBLE) / CAST(ny - py AS DOUBLE)
            ELSE gdp END AS gdp,
       (gdp IS NULL AND py IS NOT NULL AND ny IS NOT NULL) AS filled
FROM (SELECT country, year, gdp,
             last_value(CASE WHEN gdp IS NOT NULL THEN year END IGNORE NULLS) OVER wb AS py,
             last_value(gdp IGNORE NULLS) OVER wb AS pg,
             first_value(CASE WHEN gdp IS NOT NULL THEN year END IGNORE NULLS) OVER wa AS ny,
             first_value(gdp IGNORE NULLS) OVER wa AS ng
      FROM economies
      WINDOW wb AS (PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             wa AS (PARTITION BY country ORDER BY year ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))"""

FORECAST_BACKTEST_SQL = compose(["annual_prices", "annual_wages"], """
SELECT * FROM (
WITH series AS (
    SELECT 'price' AS measure, product AS series, pack_size, unit, year, CAST(price AS DOUBLE) AS y
    FROM annual_prices
    UNION ALL
    SELECT 'wage', industry, NULL, NULL, year, CAST(wage AS DOUBLE) FROM annual_wages),
tests AS (
    SELECT t.measure, t.series, t.pack_size, t.unit, t.year, t.y,
           regr_slope(e.y, e.year - t.year) AS slope, avg(e.y) AS mean_y, avg(e.year - t.year) AS mean_x,
           max_by(e.y, e.year) AS latest
    FROM series t JOIN series e
      ON e.measure = t.measure AND e.series = t.series AND e.pack_size IS NOT DISTINCT FROM t.pack_size
     AND e.unit IS NOT DISTINCT FROM t.unit AND e.year < t.year
    GROUP BY t.measure, t.series, t.pack_size, t.unit, t.year, t.y HAVING count(*) >= 3)
SELECT measure, series, pack_size, unit, count(*) AS n_tests,
       round(avg(abs(mean_y - slope * mean_x - y)), 6) AS trend_error,
       round(avg(abs(latest - y)), 6) AS naive_error
FROM tests GROUP BY measure, series, pack_size, unit)""")
