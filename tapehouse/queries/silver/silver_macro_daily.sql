SELECT * EXCLUDE (line_id, is_backfill)
FROM {{clean_macro_lines}}
WHERE NOT is_backfill
QUALIFY line_id = max(line_id) OVER (PARTITION BY run_date, country, indicator_name, year)
