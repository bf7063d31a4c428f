-- The company dimension without its surrogate key, for which any unique number will do.
SELECT ticker, short_name, sector, industry, country, market_cap, currency, run_date AS valid_from,
       lead(run_date, 1, DATE '9999-12-31') OVER timeline AS valid_to,
       lead(run_date) OVER timeline IS NULL AS is_current
FROM (
    SELECT *, [sector, industry, country, market_cap::VARCHAR, currency] AS tracked
    FROM {{silver_companies_backfill}}
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY ticker ORDER BY run_date)
)
WINDOW timeline AS (PARTITION BY ticker ORDER BY run_date)
