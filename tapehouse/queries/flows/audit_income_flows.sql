WITH RECURSIVE links AS {{flow_links}}, reach AS (
    SELECT ticker, fiscal_year, source_label AS origin, target_label AS label FROM links
    UNION
    SELECT ticker, fiscal_year, origin, target_label
    FROM reach JOIN links USING (ticker, fiscal_year) WHERE label = source_label
), cycles AS (
    SELECT ticker, fiscal_year, list_sort(list(DISTINCT label)) AS labels
    FROM reach WHERE origin = label GROUP BY ALL
), inflows AS (
    SELECT ticker, fiscal_year, target_label AS label, sum(abs(value)) AS inflow
    FROM links GROUP BY ALL
), outflows AS (
    SELECT ticker, fiscal_year, source_label AS label, sum(abs(value)) AS outflow
    FROM links GROUP BY ALL
), balances AS (
    SELECT ticker, fiscal_year,
           min(if(inflow = outflow, 1, least(inflow, outflow) / greatest(inflow, outflow)))
               AS balance_ratio
    FROM inflows JOIN outflows USING (ticker, fiscal_year, label) GROUP BY ALL
), drawn AS (
    SELECT *,
           CASE WHEN lower(units) LIKE '%thousand%' OR lower(units) IN ('тыс', 'тысяч') THEN 1e6
                WHEN units IS NULL OR lower(units) LIKE '%million%' OR lower(units) = 'млн' THEN 1e3
                WHEN lower(units) LIKE '%billion%' OR lower(units) = 'млрд' THEN 1e0
                ELSE 1e9 END AS divisor
    FROM {{flow_totals}}
)
SELECT ticker, fiscal_year, coalesce(labels, []) AS cycle_labels, balance_ratio, report_id,
       if(d.currency <> s.currency, NULL,
          d.total_revenue / d.divisor / nullif(s.revenue / s.divisor, 0)) AS revenue_ratio,
       if(d.currency <> s.currency, NULL,
          d.net_income / d.divisor / nullif(abs(s.net_income) / s.divisor, 0)) AS net_income_ratio
FROM drawn d
LEFT JOIN cycles USING (ticker, fiscal_year)
LEFT JOIN balances USING (ticker, fiscal_year)
LEFT JOIN (FROM {{annual_statements}} WHERE source = 'extracted') s USING (ticker, fiscal_year)
