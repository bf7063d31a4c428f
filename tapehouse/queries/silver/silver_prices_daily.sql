SELECT * EXCLUDE (line_id, is_backfill)
FROM {{clean_price_lines}}
WHERE NOT is_backfill
QUALIFY row_number() OVER (PARTITION BY run_date, ticker, date ORDER BY line_id DESC) = 1
