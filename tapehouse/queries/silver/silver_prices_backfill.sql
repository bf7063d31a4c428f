SELECT ticker, date, open, high, low, close, volume, currency, run_date
FROM {{clean_price_lines}}
WHERE is_backfill
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY run_date DESC, line_id DESC) = 1
