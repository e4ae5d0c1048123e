WITH outcomes AS (
    SELECT customer_id,
           CASE WHEN bool_or(churn = 'True') THEN 'left' WHEN bool_or(churn = 'False') THEN 'stayed'
                ELSE 'unknown' END AS outcome
    FROM subscribers
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT CASE prediction WHEN 1 THEN 'leave' WHEN 0 THEN 'stay' ELSE 'unscored' END AS predicted,
       coalesce(outcome, 'absent') AS actual, count(*) AS customers
FROM ({{latest_stored}}) FULL JOIN outcomes USING (customer_id)
GROUP BY ALL
