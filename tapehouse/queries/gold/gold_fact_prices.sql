SELECT strftime(date, '%Y%m%d')::INTEGER AS date_key, date, ticker,
       open, high, low, close, volume, currency, run_date
FROM {{clean_price_lines}}
WHERE date BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY run_date DESC, line_id DESC) = 1
