WITH outcomes AS (
    SELECT customer_id, bool_or(churn = 'True')::DOUBLE AS outcome
    FROM subscribers
    WHERE churn IN ('True', 'False')
    GROUP BY customer_id
), matched AS (
    SELECT doc_id, customer_id, prediction, label_index AS stored, outcome
    FROM ({{stored}}) LEFT JOIN outcomes USING (customer_id)
)
SELECT doc_id, customer_id, prediction, if(stored IN (0, 1), stored, coalesce(outcome, stored)) AS label_index,
       if(stored IN (0, 1), if(outcome = 1 - stored, 'conflict', 'kept'), if(outcome IS NULL, 'unknown', 'filled')) AS status
FROM matched
