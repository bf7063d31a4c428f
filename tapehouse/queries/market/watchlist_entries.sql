-- Each watchlist's distinct tickers, numbered by where they first occur.
SELECT request_id, ticker,
       (row_number() OVER (PARTITION BY request_id ORDER BY min(place)))::INTEGER AS position
FROM (
    SELECT request_id, upper(unnest(watchlist)) AS ticker,
           generate_subscripts(watchlist, 1) AS place
    FROM api_requests WHERE endpoint = 'watchlist'
)
WHERE ticker IS NOT NULL
GROUP BY request_id, ticker
