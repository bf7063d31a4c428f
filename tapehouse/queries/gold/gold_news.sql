SELECT * EXCLUDE (run_date), run_date
FROM {{silver_news_backfill}}
QUALIFY run_date = min(run_date) OVER (PARTITION BY article_id)
