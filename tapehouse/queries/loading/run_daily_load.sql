WITH latest AS (
    SELECT max(run_date) AS today FROM (
        SELECT run_date FROM bronze_prices UNION ALL SELECT run_date FROM bronze_companies
        UNION ALL SELECT run_date FROM bronze_macro UNION ALL SELECT run_date FROM bronze_news
    )
), bars AS (
    FROM {{clean_price_lines}}, latest WHERE NOT (is_backfill AND run_date = today)
), points AS (
    FROM {{clean_macro_lines}}, latest WHERE NOT (is_backfill AND run_date = today)
), profiles AS (
    SELECT *, [sector, industry, country, market_cap::VARCHAR, currency] AS tracked
    FROM {{silver_companies_backfill}}, latest WHERE NOT (is_stub AND run_date = today)
), copies AS (
    FROM {{clean_news_lines}}, latest
    QUALIFY row_number() OVER (
        PARTITION BY article_id, run_date = today ORDER BY run_date, line_id
    ) = 1
), counts (step, table_name, row_count) AS (
    SELECT 1, 'silver_prices', count(DISTINCT (ticker, date)) FROM bars WHERE run_date = today
    UNION ALL
    SELECT 2, 'silver_companies', count(*) FROM profiles WHERE run_date = today
    UNION ALL
    SELECT 3, 'silver_macro', count(DISTINCT (country, indicator_name, year))
    FROM points WHERE run_date = today
    UNION ALL
    SELECT 4, 'silver_news', count(*) FROM copies WHERE run_date = today
    UNION ALL
    SELECT 5, 'dim_company', count(*) FROM (
        FROM profiles
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY ticker ORDER BY run_date)
    )
    UNION ALL
    SELECT 6, 'dim_country', count(DISTINCT country) FROM points
    UNION ALL
    SELECT 7, 'fact_prices', count(DISTINCT (ticker, date))
    FROM bars WHERE year(date) BETWEEN 2000 AND 2030
    UNION ALL
    SELECT 8, 'fact_macro', count(DISTINCT (country, indicator_name, year)) FROM points
    UNION ALL
    SELECT 9, 'news_articles', count(*) FROM copies c
    WHERE run_date < today OR NOT EXISTS (
        FROM copies s
        WHERE s.article_id = c.article_id AND s.run_date < s.today
          AND s.pub_date::DATE >= s.today - 14
    )
)
SELECT step, table_name, today AS run_date, row_count FROM counts, latest
