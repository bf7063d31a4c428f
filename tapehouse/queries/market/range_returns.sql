WITH bars AS {{gold_fact_prices}}
SELECT r.request_id, q.ticker,
       if(a.close IS NOT NULL AND z.close IS NOT NULL, 'range', 'day') AS basis,
       if(basis = 'range', a.close, q.open) AS start_price,
       if(basis = 'range', z.close, q.close) AS end_price,
       (end_price - start_price) / nullif(start_price, 0) * 100 AS return_pct
FROM api_requests r
JOIN {{stream_latest_quotes}} q ON q.ticker = upper(r.ticker)
LEFT JOIN bars a ON a.ticker = q.ticker AND a.date = r.from_date
LEFT JOIN bars z ON z.ticker = q.ticker AND z.date = r.to_date
WHERE r.endpoint = 'range'
