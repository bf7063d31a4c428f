SELECT r.request_id,
       (row_number() OVER (
           PARTITION BY r.request_id ORDER BY pub_date DESC, article_id
       ))::INTEGER AS position,
       article_id, m.source, title, url, pub_date, topics, impact, weight
FROM api_requests r JOIN {{company_mentions}} m
  ON m.ticker = upper(r.ticker) AND m.day BETWEEN r.on_date - 3 AND r.on_date + 3
WHERE r.endpoint = 'causality'
QUALIFY position <= 20
