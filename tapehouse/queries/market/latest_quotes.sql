SELECT ticker, name, sector, coalesce(sector IN ('Commodity', 'FX'), false) AS is_instrument,
       date, open, high, low, close, volume, currency, change_pct
FROM {{stream_latest_quotes}} quotes LEFT JOIN ticker_book USING (ticker)
