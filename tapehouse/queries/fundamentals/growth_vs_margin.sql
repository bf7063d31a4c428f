SELECT ticker, fiscal_year, lag(fiscal_year) OVER years AS previous_year,
       earnings / nullif(revenue_bn, 0) * 100 AS ebitda_margin,
       (revenue_bn - lag(revenue_bn) OVER years) / nullif(lag(revenue_bn) OVER years, 0) * 100
           AS revenue_growth,
       coalesce(total_assets_bn, 1) AS assets_bn
FROM {{annual_earnings}}
WINDOW years AS (PARTITION BY ticker ORDER BY fiscal_year)
QUALIFY is_latest AND ebitda_margin IS NOT NULL AND revenue_growth IS NOT NULL
