SELECT request_id,
       (row_number() OVER (
           PARTITION BY request_id ORDER BY year DESC, indicator_name, country_code
       ))::INTEGER AS position,
       indicator_name, country_code, year, value
FROM api_requests JOIN {{gold_fact_macro}} points
  ON (coalesce(indicator, '') = '' OR indicator_name = indicator)
 AND (coalesce(country, '') = '' OR country_code = upper(country))
 AND (coalesce(from_year, 0) = 0 OR year >= from_year)
 AND (coalesce(to_year, 0) = 0 OR year <= to_year)
WHERE endpoint = 'macro'
QUALIFY position <= 2000
