-- One full-year statement per ticker and year, with the divisor that puts it in billions.
SELECT *,
       CASE WHEN lower(units) LIKE '%thousand%' OR lower(units) IN ('тыс', 'тысяч') THEN 1e6
            WHEN units IS NULL OR lower(units) LIKE '%million%' OR lower(units) = 'млн' THEN 1e3
            WHEN lower(units) LIKE '%billion%' OR lower(units) = 'млрд' THEN 1e0
            ELSE 1e9 END AS divisor
FROM {{statements_with_fallback}}
WHERE quarter IS NULL
QUALIFY position = min(position) OVER (PARTITION BY ticker, fiscal_year)
