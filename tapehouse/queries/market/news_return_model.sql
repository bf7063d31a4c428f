WITH points AS (
    SELECT sector, s.score::DOUBLE AS x, (close - open) / open * 100 AS y
    FROM {{gold_fact_prices}} b
    JOIN ticker_book USING (ticker)
    JOIN {{ticker_daily_sentiment}} s ON s.ticker = b.ticker AND s.day = b.date
    WHERE open > 0 AND close > 0
), fits AS (
    SELECT sector, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY sector HAVING count(*) >= 3 AND min(x) < max(x)
)
SELECT sector, count(*) AS observations, slope, intercept,
       sqrt(avg(pow(y - slope * x - intercept, 2))) AS rmse
FROM points LEFT JOIN fits USING (sector)
GROUP BY sector, slope, intercept
