SELECT indicator_name, (row_number() OVER (ORDER BY indicator_name))::INTEGER AS indicator_position
FROM {{gold_fact_macro}}
GROUP BY indicator_name
