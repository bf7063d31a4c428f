SELECT * FROM {{silver_news_backfill}} WHERE run_date = (SELECT max(run_date) FROM bronze_news)
