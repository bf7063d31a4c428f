SELECT s.entity_id AS owned_id, position, s.name AS owned_name, s.entity_type AS owned_type,
       s.ticker AS owned_ticker, owner_id, o.name AS owner_name, o.entity_type AS owner_type,
       stake, since, count(DISTINCT s.entity_id) OVER (PARTITION BY owner_id) AS owner_holdings
FROM (
    SELECT *, unnest(owners, recursive := true),
           (generate_subscripts(owners, 1) - 1)::INTEGER AS position
    FROM entities
) s LEFT JOIN entities o ON o.entity_id = s.owner_id
WHERE owner_id IS NOT NULL
