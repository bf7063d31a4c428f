SELECT r.request_id, r.on_date, v.* EXCLUDE (is_current)
FROM api_requests r JOIN {{company_versions}} v ON v.ticker = upper(r.ticker)
WHERE r.endpoint = 'company'
  AND if(r.on_date IS NULL, v.is_current, v.valid_from <= r.on_date AND r.on_date < v.valid_to)
