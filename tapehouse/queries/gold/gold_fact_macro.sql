SELECT country AS country_code, indicator_name, year, value, run_date
FROM {{clean_macro_lines}}
QUALIFY row_number() OVER (
    PARTITION BY country, indicator_name, year ORDER BY run_date DESC, line_id DESC
) = 1
