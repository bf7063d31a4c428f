WITH raw AS {{flow_links}}, reduced AS {{flow_reduce}}, nodes AS (
    SELECT *,
           (SELECT sum(value) FROM raw l
            WHERE (l.ticker, l.fiscal_year, l.source_label) = (n.ticker, n.fiscal_year, n.label))
               AS outflow,
           (SELECT sum(value) FROM raw l
            WHERE (l.ticker, l.fiscal_year, l.target_label) = (n.ticker, n.fiscal_year, n.label))
               AS inflow,
           (SELECT coalesce(sum(value), 0) FROM reduced l
            WHERE (l.ticker, l.fiscal_year, l.target_label) = (n.ticker, n.fiscal_year, n.label))
               AS shown_inflow
    FROM {{flow_nodes}} n
), revenue AS (
    SELECT ticker, fiscal_year, coalesce(sum(outflow) FILTER (inflow IS NULL), 0) AS total_revenue,
           arg_min(shown_inflow, node_position) FILTER (regexp_matches(
               lower(label), 'прибыль за год|чистая прибыл|profit for the year|net income|net profit'
           )) AS net_income
    FROM nodes GROUP BY ticker, fiscal_year
), costs AS (
    SELECT l.ticker, l.fiscal_year,
           coalesce(sum(value) FILTER (
               outflow IS NULL AND coalesce(kind, 'other') IN ('cost', 'other')
           ), 0) AS total_costs
    FROM reduced l LEFT JOIN nodes n
      ON (l.ticker, l.fiscal_year, l.target_label) = (n.ticker, n.fiscal_year, n.label)
    GROUP BY l.ticker, l.fiscal_year
)
SELECT ticker, fiscal_year, currency, units, total_revenue, total_costs, net_income,
       net_income / nullif(total_revenue, 0) * 100 AS net_margin_pct,
       total_costs / nullif(total_revenue, 0) * 100 AS cost_pct
FROM raw JOIN revenue USING (ticker, fiscal_year) JOIN costs USING (ticker, fiscal_year)
WHERE position = 1
