SELECT ticker, date, close, max(close) OVER past_year AS high_52w,
       min(close) OVER past_year AS low_52w, count(*) OVER past_year AS bars_52w
FROM {{gold_fact_prices}}
WINDOW past_year AS (
    PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW
)
