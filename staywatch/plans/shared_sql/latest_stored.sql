FROM ({{stored}})
WHERE customer_id IS NOT NULL AND prediction IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY stored_at DESC, doc_id DESC) = 1
