"""Reference SQL (DuckDB) for the final results of the streaming jobs in :mod:`panelytics.streaming.feeds`.

After the whole feed has been read, ingestion and yearly means equal their
batch counterparts; alerts and weekly means are stated here.
"""

from panelytics.plans.sql_parts import compose

LATE_PRICE_ALERTS_SQL = """
SELECT id, recorded_at, category_code, date_to,
       CAST(floor((epoch_us(recorded_at) - epoch_us(date_to)) / 86400000000) AS BIGINT) AS delay_days
FROM (SELECT *, row_number() OVER (
          PARTITION BY id, recorded_at ORDER BY value DESC NULLS LAST, date_from DESC NULLS LAST,
          date_to DESC NULLS LAST, category_code DESC NULLS LAST, region_code DESC NULLS LAST,
          note DESC NULLS LAST) AS rn
      FROM prices
      WHERE date_to IS NOT NULL AND epoch_us(recorded_at) - epoch_us(date_to) > 28 * 86400000000)
WHERE rn = 1"""

WEEKLY_ON_TIME_PRICES_SQL = compose(["clean_prices"], """
SELECT category_code, week_start,
       avg(value) FILTER (WHERE on_time) AS mean_value,
       count(*) FILTER (WHERE on_time) AS n_obs,
       count(*) FILTER (WHERE NOT on_time) AS late_obs
FROM (SELECT category_code, value, date_trunc('week', date_from AT TIME ZONE 'UTC') AS week_start,
             epoch_us(recorded_at) - epoch_us(date_trunc('week', date_from AT TIME ZONE 'UTC'))
                 <= 37 * 86400000000 AS on_time
      FROM clean_prices)
GROUP BY category_code, week_start
HAVING count(*) FILTER (WHERE on_time) > 0""")
