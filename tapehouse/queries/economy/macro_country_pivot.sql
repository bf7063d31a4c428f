SELECT indicator_name, year, max(value) FILTER (country_code = 'KZ') AS kz,
       max(value) FILTER (country_code = 'RU') AS ru, max(value) FILTER (country_code = 'US') AS us
FROM {{gold_fact_macro}}
WHERE country_code IN ('KZ', 'RU', 'US')
GROUP BY indicator_name, year
