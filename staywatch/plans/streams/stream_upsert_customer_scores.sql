WITH entries AS (
    SELECT customer_id, 'store' AS source, doc_id AS source_id, stored_at AS scored_at, prediction,
           probability[2] AS p_leave
    FROM prediction_docs
    WHERE prediction IN (0, 1)
    UNION ALL
    SELECT customer_id, 'topic', record_id, sent_at, prediction, p_leave FROM ({{scored_messages}})
)
FROM entries
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY scored_at DESC, source = 'topic' DESC, source_id DESC
) = 1
