-- The quality rules with their default limits, in DuckDB's dialect.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed_words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT row_id, place, word, lead(word, 1) OVER w AS second, lead(word, 2) OVER w AS third
    FROM placed_words
    WINDOW w AS (PARTITION BY row_id ORDER BY place)
),
repeated_windows AS (
    SELECT row_id, place
    FROM windows
    WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, word, second, third) > 1
),
repeats AS (
    SELECT row_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated_windows)
    GROUP BY row_id
),
lines AS (
    SELECT row_id, source, text_hash, line,
           regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+')
               AS normalised
    FROM (
        SELECT row_id, source, md5(body) AS text_hash, unnest(string_split(body, chr(10))) AS line
        FROM texts
    )
    WHERE len(normalised) > 0
),
judged_lines AS (
    SELECT row_id, line, len(normalised) AS n_words,
           count(DISTINCT text_hash) OVER (PARTITION BY source, normalised) AS holders,
           holders > 4 AND 100 * holders > count(DISTINCT text_hash) OVER (PARTITION BY source)
               AS is_boilerplate
    FROM lines
),
line_totals AS (
    SELECT row_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           sum(n_words) FILTER (is_boilerplate) AS n_removed_words
    FROM judged_lines
    GROUP BY row_id
),
measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN repeats USING (row_id) LEFT JOIN line_totals USING (row_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * n_removed_words <= 50 * n_words AS kept,
       n_removed_words
FROM measured
