WITH nearby AS (
    SELECT request_id,
           list(struct_pack(article_id, source, title, url, pub_date, topics, impact, weight)
                ORDER BY position) AS articles
    FROM {{causality_news}} GROUP BY request_id
), economy AS (
    SELECT year,
           list(struct_pack(indicator_name, country_code, year, value)
                ORDER BY indicator_name, country_code) AS points
    FROM {{gold_fact_macro}}
    WHERE indicator_name IN ('gdp_growth', 'inflation_cpi', 'interest_rate', 'unemployment')
    GROUP BY year
)
SELECT request_id, ticker, on_date,
       struct_pack(open, high, low, close, prev_close, change_pct, currency) AS price,
       coalesce(articles, []) AS news, coalesce(points, []) AS macro
FROM {{causality_price}} moves
LEFT JOIN nearby USING (request_id)
LEFT JOIN economy ON economy.year = year(on_date)
