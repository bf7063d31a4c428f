-- The patterns list the Russian and English word stems that give a node its kind.
SELECT ticker, fiscal_year, label,
       (row_number() OVER (
           PARTITION BY ticker, fiscal_year ORDER BY min(appearance)
       ))::INTEGER AS node_position,
       CASE WHEN regexp_matches(lower(label), 'прочие расходы|other cost|other exp') THEN 'other'
            WHEN regexp_matches(lower(label),
                'расход|затрат|себестоим|убыток|страхован|амортизац|износ|аренд|персонал|топливо|ремонт|аэропорт|инженерно|обслужив|реализаци|информацион|консультац|имуществ|обесценени|курсов|cost|expense|deprec|amort') THEN 'cost'
            WHEN regexp_matches(lower(label), 'прибыль|profit|ebitda|маржа') THEN 'profit'
            WHEN regexp_matches(lower(label), 'выручка|доход|поступлен|revenue|income|proceeds')
                THEN 'income'
            ELSE 'subtotal' END AS kind
FROM (
    SELECT ticker, fiscal_year, unnest([source_label, target_label]) AS label,
           unnest([2 * position, 2 * position + 1]) AS appearance
    FROM {{flow_links}}
)
GROUP BY ticker, fiscal_year, label
