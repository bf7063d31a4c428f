SELECT ticker,
       (SELECT count(DISTINCT report_id) FROM fin_statements s WHERE s.ticker = t.ticker) AS reports,
       coalesce((SELECT list_reverse_sort(list(DISTINCT fiscal_year))
                 FROM fin_flows f WHERE f.ticker = t.ticker), []) AS flow_years,
       if(EXISTS (FROM fin_statements),
          ticker IN (SELECT ticker FROM fin_statements),
          ticker IN (SELECT ticker FROM ticker_book WHERE market = 'local')) AS offered
FROM (
    SELECT ticker FROM fin_statements UNION SELECT ticker FROM fin_flows
    UNION SELECT ticker FROM ticker_book WHERE market = 'local'
) t
