-- One row per article and company that it is tagged with.
SELECT *, unnest(string_split(companies, ',')) AS ticker, pub_date::DATE AS day
FROM {{gold_news}}
WHERE companies <> ''
