-- The news lines that have an id and a title, with defaults and a parsed publication time.
SELECT line_id, feed, run_date, article_id, coalesce(source, feed) AS source,
       coalesce(source_type, if(feed = 'legal', 'legal', 'news')) AS source_type,
       title, coalesce(url, link) AS url,
       coalesce(published, run_date::TIMESTAMP) AS pub_date, published IS NULL AS pub_date_imputed,
       coalesce(language, 'ru') AS language, left(description, 500) AS description
FROM (
    SELECT *,
           CASE
               WHEN regexp_full_match(pub_date, '\d{4}-\d\d-\d\d')
                   THEN TRY_CAST(pub_date AS DATE)::TIMESTAMP
               WHEN regexp_full_match(pub_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                   THEN make_timestamp(epoch_us(TRY_CAST(pub_date AS TIMESTAMPTZ)))
               ELSE make_timestamp(epoch_us(try_strptime(pub_date, '%a, %d %b %Y %H:%M:%S %z')))
           END AS published
    FROM bronze_news
)
WHERE article_id IS NOT NULL AND title IS NOT NULL
