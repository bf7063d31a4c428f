SELECT ticker, fiscal_year,
       (row_number() OVER (
           PARTITION BY ticker, fiscal_year
           ORDER BY value DESC, source_label, target_label, currency NULLS LAST, units NULLS LAST
       ))::INTEGER AS position,
       source_label, target_label, value, currency, units
FROM (FROM fin_flows QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY report_id))
