SELECT request_id, position, ticker, date, close, currency, change_pct
FROM {{watchlist_entries}} entries LEFT JOIN {{stream_latest_quotes}} quotes USING (ticker)
