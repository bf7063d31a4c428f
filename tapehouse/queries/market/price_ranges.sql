SELECT r.request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY date DESC, b.ticker))::INTEGER AS position,
       b.* EXCLUDE (date_key, run_date)
FROM api_requests r JOIN {{gold_fact_prices}} b
  ON (coalesce(r.ticker, '') = '' OR b.ticker = upper(r.ticker))
 AND b.date BETWEEN coalesce(r.from_date, b.date) AND coalesce(r.to_date, b.date)
WHERE r.endpoint = 'prices'
QUALIFY position <= 2000
