-- The price lines that have a ticker, a readable day and a finite close.
SELECT * FROM (
    SELECT line_id, is_backfill, run_date, ticker,
           TRY_CAST(regexp_extract(date, '^\d{4}-\d\d-\d\d') AS DATE) AS date,
           if(isfinite(open), open, NULL) AS open,
           if(isfinite(high), high, NULL) AS high,
           if(isfinite(low), low, NULL) AS low,
           if(isfinite(close), close, NULL) AS close,
           TRY_CAST(trunc(volume) AS BIGINT) AS volume,
           if(feed = 'global', 'USD', 'KZT') AS currency
    FROM bronze_prices
)
WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
