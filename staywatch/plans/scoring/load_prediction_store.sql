WITH texts AS (
    SELECT doc_id, list_count([{{features}}, label_index]) AS present FROM prediction_docs
)
SELECT doc_id, stored_day, customer_id, {{attributes}}, label_index, prediction, p_stay, p_leave,
       (present - list_count([{{features}}, label_index]))::INTEGER AS unreadable
FROM ({{stored}}) JOIN texts USING (doc_id)
