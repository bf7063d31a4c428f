SELECT article_id, pub_date::DATE AS pub_day, source, title, url, pub_date,
       min(run_date) OVER article AS first_run_date, max(run_date) OVER article AS last_run_date,
       count(*) OVER article AS copies
FROM {{clean_news_lines}}
WINDOW article AS (PARTITION BY article_id)
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY run_date DESC, line_id DESC) = 1
