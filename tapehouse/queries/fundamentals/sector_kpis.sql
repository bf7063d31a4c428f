SELECT ticker, position, sector, kpi, coalesce(label, kpi) AS label, value
FROM (
    SELECT ticker, sector, unnest(sector_kpis, recursive := true),
           (generate_subscripts(sector_kpis, 1) - 1)::INTEGER AS position
    FROM ticker_book
) kpis LEFT JOIN lookups ON kind = 'kpi' AND term = kpi
WHERE kpi IS NOT NULL
