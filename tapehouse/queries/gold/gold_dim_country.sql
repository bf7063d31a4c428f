SELECT DISTINCT country, label AS country_name
FROM {{clean_macro_lines}} points LEFT JOIN lookups ON kind = 'country_name' AND term = country
