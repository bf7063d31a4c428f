SELECT ticker, fiscal_year, source, currency,
       coalesce(net_interest_income, revenue) / divisor AS revenue_bn,
       operating_profit / divisor AS operating_profit_bn, ebitda / divisor AS ebitda_bn,
       net_income / divisor AS net_income_bn, total_assets / divisor AS total_assets_bn,
       total_liabilities / divisor AS total_liabilities_bn,
       total_equity / divisor AS total_equity_bn, total_debt / divisor AS total_debt_bn,
       cash_and_equivalents / divisor AS cash_bn, capex / divisor AS capex_bn,
       operating_cash_flow / divisor AS operating_cash_flow_bn,
       coalesce(free_cash_flow, operating_cash_flow + capex) / divisor AS free_cash_flow_bn, eps,
       fiscal_year = max(fiscal_year) OVER (PARTITION BY ticker) AS is_latest
FROM {{annual_statements}}
