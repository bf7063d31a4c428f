-- The yearly figures with EBITDA, for which operating profit stands in except at banks.
SELECT a.*, coalesce(ebitda_bn, if(is_bank, NULL, operating_profit_bn)) AS earnings
FROM {{annual_financials}} a LEFT JOIN ticker_book USING (ticker)
