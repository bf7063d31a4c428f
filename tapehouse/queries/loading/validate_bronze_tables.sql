WITH filled AS (
    SELECT 'bronze_prices' AS table_name, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM bronze_prices) ON COLUMNS(*))
    UNION ALL
    SELECT 'bronze_companies', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM bronze_companies) ON COLUMNS(*))
    UNION ALL
    SELECT 'bronze_macro', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM bronze_macro) ON COLUMNS(*))
    UNION ALL
    SELECT 'bronze_news', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM bronze_news) ON COLUMNS(*))
), totals (table_name, total_rows, keys) AS (
    SELECT 'bronze_prices', count(*), count(DISTINCT (ticker, date)) FROM bronze_prices
    UNION ALL
    SELECT 'bronze_companies', count(*), count(DISTINCT (symbol, run_date)) FROM bronze_companies
    UNION ALL
    SELECT 'bronze_macro', count(*), count(DISTINCT (country, indicator_name, date, run_date))
    FROM bronze_macro
    UNION ALL
    SELECT 'bronze_news', count(*), count(DISTINCT [article_id]) FROM bronze_news
)
SELECT table_name, name AS column_name, total_rows,
       total_rows - value AS null_count, total_rows - keys AS duplicate_count
FROM filled JOIN totals USING (table_name)
