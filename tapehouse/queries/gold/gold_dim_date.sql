WITH days AS (
    SELECT unnest(generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE
           AS date
)
SELECT strftime(date, '%Y%m%d')::INTEGER AS date_key, date, year(date)::INTEGER AS year,
       quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month,
       weekofyear(date)::INTEGER AS week, (dayofweek(date) + 1)::INTEGER AS day_of_week,
       isodow(date) >= 6 AS is_weekend, date IN (SELECT date FROM {{gold_fact_prices}}) AS has_bars
FROM days
