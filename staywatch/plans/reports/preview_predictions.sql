SELECT doc_id, stored_at, customer_id, state, prediction, probability[2] AS p_leave
FROM prediction_docs
ORDER BY stored_at DESC, doc_id DESC
LIMIT 20
