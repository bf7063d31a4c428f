SELECT briefing_date, count(*)::INTEGER AS article_count,
       string_agg(
           '[' || ref || '] [' || source || '] ' || title || ' (impact: ' || impact || ')',
           chr(10) ORDER BY ref
       ) AS context
FROM {{briefing_candidates}}
GROUP BY briefing_date
