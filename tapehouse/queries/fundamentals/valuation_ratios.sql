WITH per_share AS (
    SELECT ticker, book_value_ps, dps
    FROM (
        SELECT ticker, unnest(annual, recursive := true), generate_subscripts(annual, 1) AS place
        FROM ticker_book
    )
    WHERE year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY year DESC, place) = 1
)
SELECT ticker, fiscal_year, close AS price,
       nullif(close, 0) * nullif(shares_outstanding, 0) / 1e9 AS market_cap_bn,
       nullif(close, 0) / nullif(eps, 0) AS pe, nullif(close, 0) / nullif(book_value_ps, 0) AS pb,
       nullif(dps, 0) / nullif(close, 0) * 100 AS dividend_yield_pct,
       if(ebitda_bn > 0,
          (market_cap_bn + coalesce(total_debt_bn, 0) - coalesce(cash_bn, 0)) / ebitda_bn,
          NULL) AS ev_ebitda
FROM ticker_book
JOIN {{stream_latest_quotes}} quotes USING (ticker)
JOIN {{annual_financials}} financials USING (ticker)
LEFT JOIN per_share USING (ticker)
WHERE is_latest AND sector NOT IN ('Commodity', 'FX')
