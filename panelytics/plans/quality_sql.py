"""Reference SQL (DuckDB) for the data-quality reports in :mod:`panelytics.plans.quality`."""

from panelytics.plans.sql_parts import compose, exact_mean, utc_year

PRICE_VOLATILITY_SQL = compose(["clean_prices"], """
SELECT p.price_year AS year, c.name AS product, c.price_value AS pack_size, c.price_unit AS unit,
       count(*) AS n_obs, avg(p.value) AS mean_price, stddev_samp(p.value) AS std_price,
       stddev_samp(p.value) / NULLIF(avg(p.value), 0) AS cv,
       min(p.value) AS min_price, max(p.value) AS max_price
FROM clean_prices p JOIN categories c ON p.category_code = c.code
GROUP BY p.price_year, c.name, c.price_value, c.price_unit""")

PRICE_OUTLIERS_SQL = compose(["clean_prices"], """
SELECT p.id, p.category_code, p.price_year, p.value, m.group_median,
       p.value / NULLIF(m.group_median, 0) AS ratio
FROM clean_prices p
JOIN (SELECT category_code, price_year, median(value) AS group_median
      FROM clean_prices GROUP BY category_code, price_year) m
  ON p.category_code = m.category_code AND p.price_year = m.price_year
WHERE CAST(p.value AS DECIMAL(18,6)) > 3 * CAST(m.group_median AS DECIMAL(18,6))
   OR 3 * CAST(p.value AS DECIMAL(18,6)) < CAST(m.group_median AS DECIMAL(18,6))""")

PRICE_SERIES_GAPS_SQL = compose(["clean_prices"], """
SELECT category_code, region_code, min(week) AS first_week, max(week) AS last_week,
       count(DISTINCT week) AS weeks_observed,
       CAST(date_diff('day', min(week), max(week)) / 7 + 1 - count(DISTINCT week) AS BIGINT)
           AS weeks_missing
FROM (SELECT category_code, region_code, date_trunc('week', date_from AT TIME ZONE 'UTC') AS week
      FROM clean_prices)
GROUP BY category_code, region_code""")

PAYROLL_COVERAGE_SQL = compose(["clean_payroll"], """
SELECT industry_branch_code, payroll_year AS year,
       CAST(count(DISTINCT payroll_quarter) AS INTEGER) AS quarters_present,
       count(*) AS n_rows, count(DISTINCT payroll_quarter) = 4 AS complete
FROM clean_payroll
WHERE value_type_code = 5958 AND calculation_code = 200
GROUP BY industry_branch_code, payroll_year""")

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT {utc_year('date_from')} AS year, category_code, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(date_to) > 28 * 86400000000) AS late_rows,
       CAST(floor(max(epoch_us(recorded_at) - epoch_us(date_to)) / 86400000000) AS BIGINT)
           AS max_delay_days
FROM prices
WHERE date_to IS NOT NULL
GROUP BY ALL"""

REVISION_REPORT_SQL = compose(["current_prices"], """
SELECT r.id, r.n_rows, v.n_versions, r.first_recorded_at, r.last_recorded_at, f.first_value,
       c.value AS current_value, f.first_value IS DISTINCT FROM c.value AS value_changed
FROM (SELECT id, count(*) AS n_rows, min(recorded_at) AS first_recorded_at,
             max(recorded_at) AS last_recorded_at
      FROM prices GROUP BY id HAVING count(*) > 1) r
JOIN (SELECT id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM prices) GROUP BY id) v
  ON r.id = v.id
JOIN (SELECT id, value AS first_value FROM (
          SELECT id, value, row_number() OVER (PARTITION BY id ORDER BY recorded_at, value NULLS FIRST) AS rn
          FROM prices) WHERE rn = 1) f
  ON r.id = f.id
JOIN current_prices c ON r.id = c.id""")

_VERSION_COLS = "id, value, category_code, date_from, date_to, region_code, recorded_at"

PRICE_REVISION_IMPACT_SQL = f"""
WITH ranked AS (
    SELECT {_VERSION_COLS},
        row_number() OVER (PARTITION BY id ORDER BY recorded_at ASC NULLS FIRST,
            value ASC NULLS FIRST, date_from ASC NULLS FIRST, date_to ASC NULLS FIRST,
            category_code ASC NULLS FIRST, region_code ASC NULLS FIRST) AS first_rn,
        row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC NULLS LAST,
            value DESC NULLS LAST, date_from DESC NULLS LAST, date_to DESC NULLS LAST,
            category_code DESC NULLS LAST, region_code DESC NULLS LAST) AS current_rn
    FROM prices),
first_v AS (SELECT * FROM ranked WHERE first_rn = 1),
current_v AS (SELECT * FROM ranked WHERE current_rn = 1),
versions AS (
    SELECT f.value, f.category_code, f.date_from, f.date_to, FALSE AS is_current,
           f.value IS DISTINCT FROM c.value AS changed
    FROM first_v f JOIN current_v c ON f.id = c.id
    UNION ALL
    SELECT c.value, c.category_code, c.date_from, c.date_to, TRUE,
           f.value IS DISTINCT FROM c.value
    FROM first_v f JOIN current_v c ON f.id = c.id),
valid AS (
    SELECT * FROM versions
    WHERE value IS NOT NULL AND value > 0 AND date_to IS NOT NULL
      AND NOT coalesce(date_to < date_from, FALSE)
      AND category_code IN (SELECT code FROM categories WHERE code IS NOT NULL)),
yearly AS (
    SELECT {utc_year('v.date_from')} AS year, k.name AS product, k.price_value AS pack_size,
           k.price_unit AS unit,
           {exact_mean('CASE WHEN NOT v.is_current THEN v.value END')} AS first_price,
           {exact_mean('CASE WHEN v.is_current THEN v.value END')} AS current_price,
           count(CASE WHEN v.is_current AND v.changed THEN 1 END) AS revised_ids
    FROM valid v JOIN categories k ON v.category_code = k.code
    GROUP BY ALL)
SELECT year, product, pack_size, unit, first_price, current_price,
       CAST(current_price - first_price AS DECIMAL(18,2)) AS price_change, revised_ids
FROM yearly"""


def _reconciled(feed: str, delivered: str, labelled: str) -> str:
    """Every raw row of a feed numbered among its copies and compared with its id's current version."""
    return f"""
SELECT '{feed}' AS feed, CAST(date_trunc('month', f.{delivered} AT TIME ZONE 'UTC') AS DATE) AS delivery_month,
       count(*) AS raw_rows,
       count(*) FILTER (WHERE f.copy > 1) AS repeated_rows,
       count(*) FILTER (WHERE f.copy = 1 AND f.version > 1) AS superseded_rows,
       count(*) FILTER (WHERE f.copy = 1 AND f.version = 1 AND c.reason IS NOT NULL) AS quarantined_rows,
       count(*) FILTER (WHERE f.copy = 1 AND f.version = 1 AND c.reason IS NULL) AS clean_rows
FROM numbered_{feed} f JOIN {labelled} c ON f.id = c.id
GROUP BY ALL"""


DELIVERY_RECONCILIATION_SQL = compose(["labelled_prices", "labelled_payroll"], f"""
SELECT * FROM (
WITH numbered_prices AS (
    SELECT *, row_number() OVER (PARTITION BY id, value, category_code, date_from, date_to, region_code,
                                 recorded_at, note) AS copy,
           dense_rank() OVER (PARTITION BY id ORDER BY recorded_at DESC, value DESC NULLS LAST,
               date_from DESC NULLS LAST, date_to DESC NULLS LAST, category_code DESC NULLS LAST,
               region_code DESC NULLS LAST, note DESC NULLS LAST) AS version
    FROM prices),
numbered_payroll AS (
    SELECT *, row_number() OVER (PARTITION BY id, value, value_type_code, unit_code, calculation_code,
                                 industry_branch_code, payroll_year, payroll_quarter, region_code,
                                 published_at) AS copy,
           dense_rank() OVER (PARTITION BY id ORDER BY published_at DESC, value DESC NULLS LAST,
               payroll_year DESC NULLS LAST, payroll_quarter DESC NULLS LAST, value_type_code DESC NULLS LAST,
               unit_code DESC NULLS LAST, calculation_code DESC NULLS LAST,
               industry_branch_code DESC NULLS LAST, region_code DESC NULLS LAST) AS version
    FROM payroll)
{_reconciled('prices', 'recorded_at', 'labelled_prices')}
UNION ALL
{_reconciled('payroll', 'published_at', 'labelled_payroll')})""")
