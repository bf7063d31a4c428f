SELECT DISTINCT report_id, extracted_at, ticker, fiscal_year, total_assets,
       total_equity + total_liabilities AS implied_assets,
       abs(total_assets - implied_assets) / total_assets * 100 AS gap_pct
FROM fin_statements
WHERE total_assets <> 0 AND total_equity <> 0 AND total_liabilities <> 0 AND gap_pct > 1
