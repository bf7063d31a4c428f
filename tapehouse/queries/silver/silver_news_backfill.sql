SELECT * EXCLUDE (line_id, feed)
FROM {{clean_news_lines}} lines JOIN {{tag_articles}} tags USING (line_id)
QUALIFY line_id = min(line_id) OVER (PARTITION BY run_date, article_id)
