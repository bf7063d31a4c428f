WITH profiles AS {{silver_companies_daily}}
SELECT *, false AS is_stub FROM profiles
UNION ALL
SELECT d.run_date, b.ticker, NULL, NULL, NULL, 'KZ', NULL, 'KZT', true
FROM (SELECT DISTINCT run_date FROM bronze_companies) d, ticker_book b
WHERE b.market = 'local'
  AND NOT EXISTS (FROM profiles p WHERE p.run_date = d.run_date AND p.ticker = b.ticker)
