SELECT r.request_id, b.ticker, r.on_date, b.date AS bar_date, b.open, b.high, b.low, b.close,
       lead(b.close) OVER newest AS prev_close,
       round((b.close - prev_close) / nullif(prev_close, 0) * 100, 2) AS change_pct, b.currency
FROM api_requests r JOIN {{gold_fact_prices}} b
  ON b.ticker = upper(r.ticker) AND b.date BETWEEN r.on_date - 5 AND r.on_date
WHERE r.endpoint = 'causality'
WINDOW newest AS (PARTITION BY r.request_id ORDER BY b.date DESC)
QUALIFY row_number() OVER newest = 1
