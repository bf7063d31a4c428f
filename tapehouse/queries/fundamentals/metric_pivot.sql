WITH entries AS {{watchlist_entries}}, figures AS (
    SELECT ticker, fiscal_year, metric,
           if(metric IN ('eps', 'net_margin'), amount, amount / divisor) AS figure
    FROM (
        SELECT *, net_income / nullif(coalesce(net_interest_income, revenue), 0) * 100 AS net_margin
        FROM {{annual_statements}}
    ) UNPIVOT INCLUDE NULLS (amount FOR metric IN (
        revenue, gross_profit, operating_profit, ebitda, net_income, free_cash_flow,
        operating_cash_flow, total_assets, total_debt, total_equity, cash_and_equivalents, capex,
        net_interest_income, eps, net_margin
    ))
), grid AS (
    SELECT DISTINCT request_id, metric, fiscal_year FROM entries JOIN figures USING (ticker)
)
SELECT request_id, metric, fiscal_year, list(ticker ORDER BY position) AS tickers,
       list(figure ORDER BY position) AS metric_values
FROM grid JOIN entries USING (request_id) LEFT JOIN figures USING (ticker, fiscal_year, metric)
GROUP BY request_id, metric, fiscal_year
