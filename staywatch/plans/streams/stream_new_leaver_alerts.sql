WITH baselines AS (
    SELECT customer_id, stored_at, doc_id, prediction AS baseline
    FROM prediction_docs
    WHERE prediction IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id, stored_at ORDER BY doc_id DESC) = 1
)
SELECT record_id, sent.customer_id, sent_at, p_leave, doc_id AS baseline_doc_id
FROM ({{scored_messages}}) AS sent
ASOF JOIN baselines ON sent.customer_id = baselines.customer_id AND sent_at >= stored_at
WHERE p_leave > 0.5 AND baseline = 0
