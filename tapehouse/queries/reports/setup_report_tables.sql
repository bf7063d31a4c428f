SELECT table_name, fiscal_year, count(*) AS row_count,
       count(DISTINCT report_id) AS reports, count(DISTINCT ticker) AS tickers
FROM (
    SELECT 'fin_reports' AS table_name, fiscal_year, report_id, ticker FROM fin_reports
    UNION ALL SELECT 'fin_statements', fiscal_year, report_id, ticker FROM fin_statements
    UNION ALL SELECT 'fin_flows', fiscal_year, report_id, ticker FROM fin_flows
)
GROUP BY table_name, fiscal_year
