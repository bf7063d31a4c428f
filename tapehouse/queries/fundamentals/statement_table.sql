SELECT ticker, source, report_id, fiscal_year, quarter, currency, units,
       coalesce(net_interest_income, revenue) AS revenue, net_income, ebitda, total_assets,
       total_liabilities, total_equity, total_debt, capex, operating_cash_flow
FROM {{statements_with_fallback}}
