"""Reference SQL (DuckDB) for the growth comparisons in :mod:`panelytics.plans.growth`."""

from panelytics.plans.analytics_sql import FOOD_PRICE_INDEX_SQL
from panelytics.plans.marts_sql import ANNUAL_HEADCOUNTS_SQL, REGIONAL_ANNUAL_PRICES_SQL
from panelytics.plans.sql_parts import compose, exact_mean, pct_change, ratio


def _same_pack(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}"
                        for c in ("product", "pack_size", "unit"))


WAGE_PRICE_ELASTICITY_SQL = compose(["annual_prices", "annual_wages"], f"""
SELECT * FROM (
WITH shared_years AS (
    SELECT DISTINCT year FROM annual_wages WHERE year IN (SELECT year FROM annual_prices)),
shared_steps AS (
    SELECT year, lag(year) OVER (ORDER BY year) AS prev_year FROM shared_years),
mean_wages AS (
    SELECT year, {exact_mean('wage')} AS wage FROM annual_wages
    WHERE year IN (SELECT year FROM shared_years) GROUP BY year),
wage_growth AS (
    SELECT s.year, {ratio('w.wage', 'pw.wage')} - 1 AS x
    FROM shared_steps s JOIN mean_wages w ON w.year = s.year JOIN mean_wages pw ON pw.year = s.prev_year),
price_growth AS (
    SELECT s.year, c.product, c.pack_size, c.unit, {ratio('c.price', 'p.price')} - 1 AS y
    FROM shared_steps s JOIN annual_prices c ON c.year = s.year
    JOIN annual_prices p ON p.year = s.prev_year AND {_same_pack('c', 'p')})
SELECT product, pack_size, unit, count(*) AS n_years,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM price_growth JOIN wage_growth USING (year)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY product, pack_size, unit
HAVING count(*) >= 3)""")

REGIONAL_PRICE_DISPERSION_SQL = f"""
WITH regional AS ({REGIONAL_ANNUAL_PRICES_SQL})
SELECT year, product, pack_size, unit, count(*) AS n_regions,
       min(price) AS min_price, max(price) AS max_price, {exact_mean('price')} AS mean_price,
       {ratio('max(price)', 'min(price)')} AS max_min_ratio,
       CASE WHEN avg(CAST(price AS DOUBLE)) > 0
            THEN stddev_pop(CAST(price AS DOUBLE)) / avg(CAST(price AS DOUBLE)) END AS cv
FROM regional
WHERE region_code IS NOT NULL AND price IS NOT NULL
GROUP BY year, product, pack_size, unit
HAVING count(*) >= 2"""

INDUSTRY_HEADCOUNT_SHIFT_SQL = compose(["annual_wages"], f"""
SELECT * FROM (
WITH heads AS (
    SELECT year, industry, headcount FROM ({ANNUAL_HEADCOUNTS_SQL}) WHERE calculation = 100),
shares AS (
    SELECT h.year, h.industry, h.headcount, {ratio('h.headcount', 't.total')} AS share
    FROM heads h JOIN (SELECT year, sum(headcount) AS total FROM heads GROUP BY year) t
      ON h.year = t.year),
head_steps AS (
    SELECT year, lag(year) OVER (ORDER BY year) AS prev_year
    FROM (SELECT DISTINCT year FROM shares WHERE year IS NOT NULL))
SELECT s.year, s.industry, s.headcount, s.share, ps.share AS prev_share,
       (s.share - ps.share) * 100.0 AS share_change_pp,
       w.wage, pw.wage AS prev_wage, {pct_change('w.wage', 'pw.wage')} AS wage_pct
FROM shares s
JOIN head_steps st ON st.year = s.year
LEFT JOIN shares ps ON ps.year = st.prev_year AND ps.industry = s.industry
LEFT JOIN annual_wages w ON w.year = s.year AND w.industry = s.industry
LEFT JOIN annual_wages pw ON pw.year = st.prev_year AND pw.industry = s.industry)""")

PRICE_INDEX_CHAIN_SQL = compose(["annual_prices"], f"""
SELECT * FROM (
WITH price_steps AS (
    SELECT year, lag(year) OVER (ORDER BY year) AS prev_year
    FROM (SELECT DISTINCT year FROM annual_prices WHERE year IS NOT NULL)),
links AS (
    SELECT s.year, count(*) AS n_linked, sum(c.price) AS now_cost, sum(p.price) AS then_cost
    FROM price_steps s JOIN annual_prices c ON c.year = s.year
    JOIN annual_prices p ON p.year = s.prev_year AND {_same_pack('c', 'p')}
    GROUP BY s.year),
chain AS (
    SELECT s.year, s.prev_year, coalesce(l.n_linked, 0) AS n_linked,
           CASE WHEN l.now_cost > 0 AND l.then_cost > 0
                THEN {ratio('l.now_cost', 'l.then_cost')} END AS link_ratio
    FROM price_steps s LEFT JOIN links l ON l.year = s.year),
fixed AS (
    SELECT c.year, CASE WHEN sum(c.price) > 0 AND sum(b.price) > 0
                        THEN 100.0 * {ratio('sum(c.price)', 'sum(b.price)')} END AS fixed_base_index
    FROM annual_prices c
    JOIN (SELECT * FROM annual_prices WHERE year = (SELECT min(year) FROM annual_prices)) b
      ON {_same_pack('c', 'b')}
    GROUP BY c.year),
geometric AS ({FOOD_PRICE_INDEX_SQL})
SELECT ch.year, ch.n_linked, ch.link_ratio,
       CASE WHEN ch.prev_year IS NULL THEN 100.0
            WHEN sum(CASE WHEN ch.prev_year IS NOT NULL AND ch.link_ratio IS NULL THEN 1 ELSE 0 END)
                 OVER w = 0
            THEN 100.0 * exp(sum(CASE WHEN ch.prev_year IS NOT NULL THEN ln(ch.link_ratio) END) OVER w)
       END AS chained_index,
       f.fixed_base_index, g.price_index AS geometric_index
FROM chain ch
LEFT JOIN fixed f ON f.year = ch.year
LEFT JOIN geometric g ON g.year = ch.year
WINDOW w AS (ORDER BY ch.year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))""")

WAGE_DISPERSION_BY_YEAR_SQL = compose(["annual_wages"], f"""
SELECT * FROM (
WITH yearly AS (
    SELECT year, count(*) AS n_industries, min(wage) AS min_wage, max(wage) AS max_wage,
           {exact_mean('wage')} AS mean_wage, {ratio('max(wage)', 'min(wage)')} AS max_min_ratio,
           CASE WHEN avg(CAST(wage AS DOUBLE)) > 0
                THEN stddev_pop(CAST(wage AS DOUBLE)) / avg(CAST(wage AS DOUBLE)) END AS cv
    FROM annual_wages WHERE wage IS NOT NULL GROUP BY year),
wage_steps AS (
    SELECT year, lag(year) OVER (ORDER BY year) AS prev_year FROM yearly WHERE year IS NOT NULL)
SELECT y.*, y.cv - p.cv AS cv_change
FROM yearly y
LEFT JOIN wage_steps s ON s.year = y.year
LEFT JOIN yearly p ON p.year = s.prev_year)""")

REGIONAL_REAL_WAGE_SQL = compose(["clean_payroll"], f"""
SELECT * FROM (
WITH region_wages AS (
    SELECT payroll_year AS year, region_code, {exact_mean('value')} AS wage
    FROM clean_payroll
    WHERE value_type_code = 5958 AND calculation_code = 200 AND region_code IS NOT NULL
    GROUP BY payroll_year, region_code),
region_prices AS (
    SELECT * FROM ({REGIONAL_ANNUAL_PRICES_SQL}) WHERE region_code IS NOT NULL AND price > 0),
region_years AS (
    SELECT w.year, w.region_code FROM region_wages w
    WHERE EXISTS (SELECT 1 FROM region_prices p
                  WHERE p.year = w.year AND p.region_code = w.region_code)),
base AS (SELECT region_code, min(year) AS base_year FROM region_years GROUP BY region_code),
base_prices AS (
    SELECT p.* FROM region_prices p
    JOIN base b ON p.region_code = b.region_code AND p.year = b.base_year),
price_index AS (
    SELECT c.year, c.region_code, count(*) AS n_packs,
           100.0 * exp(avg(ln(CAST(c.price AS DOUBLE) / CAST(b.price AS DOUBLE)))) AS price_index
    FROM region_prices c
    JOIN region_years y ON y.year = c.year AND y.region_code = c.region_code
    JOIN base_prices b ON b.region_code = c.region_code AND {_same_pack('c', 'b')}
    GROUP BY c.year, c.region_code)
SELECT y.year, y.region_code, w.wage, 100.0 * {ratio('w.wage', 'bw.wage')} AS wage_index,
       coalesce(i.n_packs, 0) AS n_packs, i.price_index,
       100.0 * (100.0 * {ratio('w.wage', 'bw.wage')}) / i.price_index AS real_wage_index
FROM region_years y
JOIN region_wages w ON w.year = y.year AND w.region_code = y.region_code
JOIN base b ON b.region_code = y.region_code
JOIN region_wages bw ON bw.region_code = y.region_code AND bw.year = b.base_year
LEFT JOIN price_index i ON i.year = y.year AND i.region_code = y.region_code)""")

INDUSTRY_REAL_WAGE_SQL = compose(["annual_wages"], f"""
SELECT * FROM (
WITH chain AS ({PRICE_INDEX_CHAIN_SQL}),
wage_rows AS (
    SELECT w.year, w.industry, w.wage, c.chained_index
    FROM annual_wages w JOIN chain c ON c.year = w.year
    WHERE w.wage IS NOT NULL AND c.chained_index IS NOT NULL),
base AS (SELECT industry, min(year) AS base_year FROM wage_rows GROUP BY industry)
SELECT r.year, r.industry, r.wage, 100.0 * {ratio('r.wage', 'b.wage')} AS wage_index,
       100.0 * {ratio('r.chained_index', 'b.chained_index')} AS price_index,
       100.0 * (100.0 * {ratio('r.wage', 'b.wage')})
             / (100.0 * {ratio('r.chained_index', 'b.chained_index')}) AS real_wage_index
FROM wage_rows r
JOIN base bb ON bb.industry = r.industry
JOIN wage_rows b ON b.industry = r.industry AND b.year = bb.base_year)""")

PRICE_GROWTH_CONTRIBUTIONS_SQL = compose(["mart"], f"""
SELECT * FROM (
WITH packs AS (SELECT DISTINCT year, product, pack_size, unit, price FROM mart),
steps AS (SELECT year, lag(year) OVER (ORDER BY year) AS prev_year FROM (SELECT DISTINCT year FROM packs)),
now AS (SELECT p.* FROM packs p JOIN steps s ON p.year = s.year WHERE s.prev_year IS NOT NULL),
before AS (SELECT s.year, p.product, p.pack_size, p.unit, p.price
           FROM packs p JOIN steps s ON p.year = s.prev_year),
means AS (SELECT year, avg(CAST(price AS DOUBLE)) AS mean_before FROM before GROUP BY year),
counts AS (SELECT year, count(*) AS n FROM now GROUP BY year)
SELECT coalesce(a.year, b.year) AS year, coalesce(a.product, b.product) AS product,
       coalesce(a.pack_size, b.pack_size) AS pack_size, coalesce(a.unit, b.unit) AS unit,
       a.price, b.price AS prev_price,
       CASE WHEN b.price IS NULL THEN 'entered' WHEN a.price IS NULL THEN 'left' ELSE 'stayed' END AS status,
       100 * CASE WHEN b.price IS NULL THEN a.price - m.mean_before
                  WHEN a.price IS NULL THEN m.mean_before - b.price
                  ELSE a.price - b.price END / (c.n * NULLIF(m.mean_before, 0)) AS contribution_pp
FROM now a FULL JOIN before b ON a.year = b.year AND {_same_pack('a', 'b')}
JOIN means m ON m.year = coalesce(a.year, b.year)
JOIN counts c ON c.year = coalesce(a.year, b.year))""")
