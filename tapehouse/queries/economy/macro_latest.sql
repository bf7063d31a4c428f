SELECT indicator_name, country_code,
       (dense_rank() OVER (ORDER BY indicator_name))::INTEGER AS indicator_position, year, value
FROM {{gold_fact_macro}}
QUALIFY year = max(year) OVER (PARTITION BY indicator_name, country_code)
