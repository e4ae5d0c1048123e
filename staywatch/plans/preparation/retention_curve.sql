WITH ages AS (
    SELECT international_plan, account_length,
           sum(count(*)) OVER (PARTITION BY international_plan ORDER BY account_length DESC)::BIGINT AS at_risk,
           count(*) FILTER (churn = 'True') AS left_rows, count(*) FILTER (churn = 'False') AS stayed_rows
    FROM ({{usable_subscribers}})
    WHERE account_length >= 0
    GROUP BY international_plan, account_length
)
SELECT *, product(1 - left_rows / at_risk) OVER (PARTITION BY international_plan ORDER BY account_length) AS retention
FROM ages
