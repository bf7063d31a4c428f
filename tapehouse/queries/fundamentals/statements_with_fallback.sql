WITH book AS (
    SELECT ticker, unnest(annual, recursive := true), generate_subscripts(annual, 1) AS place
    FROM ticker_book WHERE ticker NOT IN (SELECT ticker FROM fin_statements)
), statements AS (
    (SELECT 'extracted' AS source, * EXCLUDE (extracted_at, model) FROM fin_statements
     QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY extracted_at DESC) = 1)
    UNION ALL BY NAME
    (SELECT 'static' AS source, ticker, year AS fiscal_year, 'KZT' AS currency, 'billions' AS units,
            revenue_bn AS revenue, ebitda_bn AS ebitda, net_income_bn AS net_income, eps,
            total_assets_bn AS total_assets, total_equity_bn AS total_equity,
            total_debt_bn AS total_debt, cash_bn AS cash_and_equivalents, capex_bn AS capex
     FROM book WHERE year IS NOT NULL
     QUALIFY place = min(place) OVER (PARTITION BY ticker, year))
)
SELECT ticker,
       (row_number() OVER (
           PARTITION BY ticker ORDER BY fiscal_year DESC, quarter DESC NULLS LAST, report_id
       ))::INTEGER AS position,
       * EXCLUDE (ticker)
FROM statements
