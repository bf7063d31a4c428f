WITH annual AS {{annual_earnings}}, grid AS (
    FROM (SELECT DISTINCT ticker FROM annual), (SELECT DISTINCT fiscal_year FROM annual)
)
SELECT ticker, fiscal_year, total_debt_bn / nullif(earnings, 0) AS leverage,
       CASE WHEN round(leverage, 2) < 0 THEN 'negative' WHEN round(leverage, 2) < 1 THEN 'under_1'
            WHEN round(leverage, 2) < 2 THEN 'under_2' WHEN round(leverage, 2) < 3 THEN 'under_3'
            WHEN round(leverage, 2) < 4 THEN 'under_4' WHEN leverage IS NOT NULL THEN '4_or_more'
       END AS band
FROM grid LEFT JOIN annual USING (ticker, fiscal_year)
