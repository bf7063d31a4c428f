SELECT 1 AS step, 'silver_prices' AS table_name,
       count(DISTINCT (run_date, ticker, date)) AS row_count, count(DISTINCT run_date) AS run_dates
FROM {{clean_price_lines}}
UNION ALL
SELECT 2, 'silver_macro', count(DISTINCT (run_date, country, indicator_name, year)),
       count(DISTINCT run_date)
FROM {{clean_macro_lines}}
UNION ALL
SELECT 3, 'silver_companies', count(*), count(DISTINCT run_date) FROM {{silver_companies_backfill}}
UNION ALL
SELECT 4, 'silver_news', count(*), count(DISTINCT run_date) FROM {{silver_news_backfill}}
UNION ALL
SELECT 5, 'dim_date', DATE '2030-12-31' - DATE '2000-01-01' + 1, NULL
UNION ALL
SELECT 6, 'dim_country', count(*), NULL FROM {{gold_dim_country}}
UNION ALL
SELECT 7, 'fact_macro', count(*), NULL FROM {{gold_fact_macro}}
UNION ALL
SELECT 8, 'dim_company', count(*), NULL FROM {{company_versions}}
UNION ALL
SELECT 9, 'fact_prices', count(*), NULL FROM {{gold_fact_prices}}
UNION ALL
SELECT 10, 'news_articles', count(DISTINCT article_id), NULL FROM {{clean_news_lines}}
