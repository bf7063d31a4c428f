WITH bars AS (
    SELECT *, run_date = (SELECT max(run_date) FROM bronze_prices) AS is_incoming,
           to_json([open, high, low, close, volume]) || currency AS content
    FROM {{clean_price_lines}}
    WHERE date BETWEEN DATE '2000-01-01' AND DATE '2030-12-31' AND NOT (is_incoming AND is_backfill)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date, is_incoming ORDER BY run_date DESC, line_id DESC
    ) = 1
)
SELECT strftime(i.date, '%Y%m%d')::INTEGER AS date_key, i.ticker,
       i.open, i.high, i.low, i.close, i.volume, i.currency,
       CASE WHEN s.ticker IS NULL THEN 'inserted' WHEN s.content = i.content THEN 'unchanged'
            ELSE 'updated' END AS action,
       s.close AS stored_close
FROM bars i
LEFT JOIN (FROM bars WHERE NOT is_incoming) s ON s.ticker = i.ticker AND s.date = i.date
WHERE i.is_incoming
