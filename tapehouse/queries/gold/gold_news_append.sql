WITH stored AS (FROM {{gold_news}} WHERE run_date < (SELECT max(run_date) FROM bronze_news))
SELECT c.* EXCLUDE (run_date), c.run_date, s.article_id IS NOT NULL AS was_stored
FROM {{silver_news_daily}} c LEFT JOIN stored s ON s.article_id = c.article_id
WHERE s.article_id IS NULL OR s.pub_date::DATE < c.run_date - 14
