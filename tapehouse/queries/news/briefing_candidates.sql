SELECT briefing_date,
       (row_number() OVER (
           PARTITION BY briefing_date
           ORDER BY impact IN ('positive', 'negative') DESC, weight DESC, pub_date DESC, article_id
       ) - 1)::INTEGER AS ref,
       article_id, title, source, impact, weight, pub_date, url
FROM (SELECT DISTINCT run_date AS briefing_date FROM bronze_news) days
JOIN {{gold_news}} a ON a.run_date <= briefing_date AND a.pub_date::DATE >= briefing_date - 2
QUALIFY ref < 35
