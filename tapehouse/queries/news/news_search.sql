SELECT r.request_id,
       (row_number() OVER (
           PARTITION BY r.request_id ORDER BY pub_date DESC, article_id
       ))::INTEGER AS position,
       article_id, a.source, title, url, pub_date, companies, sectors, topics, impact, weight
FROM api_requests r JOIN {{gold_news}} a
  ON (coalesce(r.ticker, '') = '' OR list_contains(string_split(companies, ','), upper(r.ticker)))
 AND (coalesce(r.topic, '') = '' OR list_contains(string_split(topics, ','), lower(r.topic)))
 AND (coalesce(r.source, '') = '' OR a.source = lower(r.source))
 AND (r.from_date IS NULL OR pub_date::DATE >= r.from_date)
 AND (r.to_date IS NULL OR pub_date::DATE <= r.to_date)
WHERE r.endpoint = 'news' AND coalesce(r.row_limit, 50) BETWEEN 1 AND 200
QUALIFY position <= coalesce(r.row_limit, 50)
