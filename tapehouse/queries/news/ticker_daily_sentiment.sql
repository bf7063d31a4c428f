SELECT ticker, day, count(*) AS articles,
       count(*) FILTER (impact = 'positive') AS positive,
       count(*) FILTER (impact = 'negative') AS negative,
       count(*) FILTER (impact = 'mixed') AS mixed,
       count(DISTINCT source) AS sources,
       sum(weight * CASE impact WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END)::BIGINT
           AS score
FROM {{company_mentions}}
GROUP BY ticker, day
