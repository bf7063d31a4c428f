WITH lines AS (
    SELECT line_id, lower(coalesce(title, '')) AS headline,
           lower(coalesce(title, '') || ' ' || coalesce(source, feed)) AS with_source,
           coalesce(source_type = 'legal', feed = 'legal') AS is_legal
    FROM bronze_news
), keywords AS (
    SELECT 'company' AS kind, unnest(keywords) AS term, [ticker] AS codes, NULL AS weight
    FROM ticker_book
    UNION ALL
    SELECT kind, term, codes, weight FROM lookups
), hits AS (
    SELECT line_id, kind, unnest(list_append(coalesce(codes, []), NULL)) AS code, weight
    FROM lines
    JOIN keywords ON term <> '' AND contains(if(kind = 'authority', with_source, headline), term)
), tags AS (
    SELECT line_id, is_legal,
           string_agg(DISTINCT code, ',' ORDER BY code) FILTER (kind = 'company') AS company,
           string_agg(DISTINCT code, ',' ORDER BY code) FILTER (kind = 'sector') AS sector,
           string_agg(DISTINCT code, ',' ORDER BY code) FILTER (kind = 'country') AS country,
           string_agg(DISTINCT code, ',' ORDER BY code) FILTER (kind = 'topic') AS topic,
           bool_or(kind = 'positive') AS good, bool_or(kind = 'negative') AS bad,
           max(weight) FILTER (kind = 'authority') AS authority
    FROM lines LEFT JOIN hits USING (line_id)
    GROUP BY line_id, is_legal
)
SELECT line_id, coalesce(company, '') AS companies, coalesce(sector, '') AS sectors,
       coalesce(country, '') AS countries, coalesce(topic, '') AS topics,
       CASE WHEN good AND bad THEN 'mixed' WHEN good THEN 'positive' WHEN bad THEN 'negative'
            ELSE 'unknown' END AS impact,
       greatest(if(is_legal, 2, 1), authority) AS weight, is_legal,
       CASE WHEN company <> '' THEN 'company' WHEN sector <> '' THEN 'sector'
            WHEN country <> '' THEN 'country' ELSE 'general' END AS category
FROM tags
