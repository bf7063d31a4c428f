SELECT ticker, fiscal_year, earnings / nullif(revenue_bn, 0) * 100 AS ebitda_margin,
       operating_profit_bn / nullif(revenue_bn, 0) * 100 AS operating_margin,
       net_income_bn / nullif(revenue_bn, 0) * 100 AS net_margin,
       ebitda_bn IS NULL AND earnings IS NOT NULL AS ebitda_estimated
FROM {{annual_earnings}}
