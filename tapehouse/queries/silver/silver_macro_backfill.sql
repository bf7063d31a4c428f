SELECT run_date, indicator_name, count(DISTINCT (country, year)) AS row_count,
       list_sort(list(DISTINCT country)) AS countries,
       min(year) AS first_year, max(year) AS last_year
FROM {{clean_macro_lines}}
WHERE is_backfill
GROUP BY run_date, indicator_name
