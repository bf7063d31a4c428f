-- The macro lines that have a country, a plain year and a finite value.
SELECT line_id, is_backfill, run_date, country, indicator_name,
       TRY_CAST(trim(date) AS INTEGER) AS year, indicator_code, value
FROM bronze_macro
WHERE regexp_full_match(date, ' *[0-9]{4} *') AND country IS NOT NULL AND isfinite(value)
