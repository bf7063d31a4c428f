WITH links AS {{flow_links}}, judged AS (
    SELECT *,
           value < 0.06::DOUBLE * sum(value) OVER (PARTITION BY ticker, fiscal_year, source_label)
           AND NOT EXISTS (
               FROM links o
               WHERE (o.ticker, o.fiscal_year, o.source_label)
                   = (l.ticker, l.fiscal_year, l.target_label)
           ) AS is_small
    FROM links l
), marked AS (
    SELECT *,
           is_small AND count(*) OVER (PARTITION BY ticker, fiscal_year, source_label, is_small) > 1
               AS folds
    FROM judged
)
SELECT ticker, fiscal_year, position, source_label, target_label, value, 1 AS merged_links
FROM marked WHERE NOT folds
UNION ALL
SELECT ticker, fiscal_year, min(position), source_label, 'Прочие расходы', sum(value),
       count(*)::INTEGER
FROM marked WHERE folds GROUP BY ticker, fiscal_year, source_label
