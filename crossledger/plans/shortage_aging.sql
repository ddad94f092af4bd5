WITH shortages AS (
    SELECT from_code, CAST(posting_date AS DATE) AS posted, balance_to_reserve
    FROM $stock_shortages AS shortage_rows
),
aged AS (
    SELECT from_code, balance_to_reserve,
           date_diff('day', posted, (SELECT max(posted) FROM shortages)) AS age
    FROM shortages
)
SELECT from_code,
       CASE WHEN age BETWEEN 0 AND 7 THEN '0-7' WHEN age BETWEEN 8 AND 30 THEN '8-30'
            WHEN age BETWEEN 31 AND 90 THEN '31-90' WHEN age >= 91 THEN 'over 90' ELSE 'future' END AS age_band,
       count(*) AS shortages,
       CAST(sum(balance_to_reserve) AS DECIMAL(18, 5)) AS balance_to_reserve
FROM aged
GROUP BY ALL
