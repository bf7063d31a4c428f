SELECT ticker, date, open, high, low, close, volume, currency, run_date,
       (close - open) / nullif(open, 0) * 100 AS change_pct
FROM {{gold_fact_prices}}
QUALIFY date = max(date) OVER (PARTITION BY ticker)
