WITH days AS (
    SELECT unnest(generate_series(
        max(run_date) - INTERVAL 12 MONTH, max(run_date)::TIMESTAMP, INTERVAL 1 DAY
    ))::DATE AS day
    FROM bronze_news
), feed_days AS (
    FROM (SELECT DISTINCT feed FROM bronze_news), days
)
SELECT d.feed, min(day) AS window_start, max(day) AS window_end,
       count(DISTINCT article_id) AS articles,
       (count(*) FILTER (article_id IS NULL))::INTEGER AS empty_days
FROM feed_days d LEFT JOIN {{clean_news_lines}} n ON n.feed = d.feed AND n.pub_date::DATE = d.day
GROUP BY d.feed, date_trunc('month', day)
