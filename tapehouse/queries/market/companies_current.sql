SELECT row_number() OVER (ORDER BY ticker) AS position, * EXCLUDE (is_current)
FROM {{company_versions}}
WHERE is_current
