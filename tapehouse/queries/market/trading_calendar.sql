WITH bars AS {{gold_fact_prices}}, days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM bars
)
SELECT strftime(date, '%Y%m%d')::INTEGER AS date_key, date, year(date)::INTEGER AS year,
       quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month,
       weekofyear(date)::INTEGER AS week, (dayofweek(date) + 1)::INTEGER AS day_of_week,
       isodow(date) >= 6 AS is_weekend, count(ticker) AS tickers,
       TRY_CAST(sum(volume) AS BIGINT) AS volume
FROM days LEFT JOIN bars USING (date)
GROUP BY date
