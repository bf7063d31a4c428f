SELECT b.date, v.sector, b.currency, count(*) AS tickers,
       count(*) FILTER (close > open) AS advancers, count(*) FILTER (close < open) AS decliners,
       sum((close - open) / open * 100 * market_cap) / sum(market_cap) AS weighted_change_pct
FROM {{gold_fact_prices}} b JOIN {{company_versions}} v
  ON v.ticker = b.ticker AND v.valid_from <= b.date AND b.date < v.valid_to
WHERE open > 0 AND close > 0 AND market_cap > 0 AND sector IS NOT NULL
GROUP BY b.date, v.sector, b.currency
