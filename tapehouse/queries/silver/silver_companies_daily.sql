SELECT run_date, symbol AS ticker, short_name, sector, industry, country, market_cap, currency
FROM bronze_companies
WHERE symbol IS NOT NULL AND sector IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_date, symbol ORDER BY line_id DESC) = 1
