SELECT doc_id, stored_at, customer_id, prediction,
       count(*) OVER same AS copies, max(stored_at) OVER same AS last_stored_at
FROM prediction_docs
WINDOW same AS (PARTITION BY customer_id, {{attributes}}, label_index, prediction, probability)
QUALIFY row_number() OVER (same ORDER BY stored_at, doc_id) = 1
