SELECT *, row_number() OVER (ORDER BY cagr_pct DESC, ticker) AS position
FROM (
    SELECT ticker, from_year, to_year, to_year - from_year AS years,
           100 * (pow(revenues[-1] / revenues[1], 1 / (to_year - from_year)) - 1) AS cagr_pct
    FROM (
        SELECT ticker, min(fiscal_year) AS from_year, max(fiscal_year) AS to_year,
               list(revenue_bn ORDER BY fiscal_year) AS revenues
        FROM {{annual_financials}} GROUP BY ticker
    )
    WHERE to_year > from_year AND revenues[1] > 0 AND revenues[-1] > 0
)
