SELECT doc_id, customer_id, stored_at, prediction, lag(doc_id) OVER history AS previous_doc_id,
       (epoch_us(stored_at) - epoch_us(lag(stored_at) OVER history)) // 1000000 AS gap_seconds
FROM prediction_docs
WHERE customer_id IS NOT NULL AND prediction IN (0, 1)
WINDOW history AS (PARTITION BY customer_id ORDER BY stored_at, doc_id)
QUALIFY prediction != lag(prediction) OVER history
