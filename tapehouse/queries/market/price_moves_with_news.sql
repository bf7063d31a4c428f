WITH bars AS {{gold_fact_prices}}, moves AS (
    SELECT b.ticker, b.date, b.close, arg_max(p.close, p.date) AS prev_close
    FROM bars b LEFT JOIN bars p ON p.ticker = b.ticker AND p.date BETWEEN b.date - 5 AND b.date - 1
    GROUP BY b.ticker, b.date, b.close
)
SELECT b.ticker, b.date, b.close, prev_close,
       (b.close - prev_close) / nullif(prev_close, 0) * 100 AS change_pct,
       count(article_id) AS articles,
       count(*) FILTER (impact = 'positive') AS positive,
       count(*) FILTER (impact = 'negative') AS negative,
       first(article_id ORDER BY impact IN ('positive', 'negative') DESC, weight DESC,
                                 pub_date DESC, article_id) AS lead_article_id
FROM moves b LEFT JOIN {{company_mentions}} m
  ON m.ticker = b.ticker AND m.day BETWEEN b.date - 3 AND b.date + 3
GROUP BY b.ticker, b.date, b.close, prev_close
