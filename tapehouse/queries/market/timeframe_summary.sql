SELECT ticker, timeframe, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
       list(close ORDER BY date) AS closes, min(close) AS min_close, max(close) AS max_close,
       min(close) * 0.995 AS axis_low, max(close) * 1.005 AS axis_high
FROM {{gold_fact_prices}} b
JOIN (VALUES ('1M', 30), ('3M', 90), ('1Y', 365), ('ALL', NULL)) frames (timeframe, days)
  ON days IS NULL OR date >= (SELECT max(run_date) FROM bronze_prices) - days
GROUP BY ticker, timeframe
