SELECT DISTINCT ON (customer_id, payload) customer_id, state, label_index, p_leave, prediction
FROM ({{scored_messages}})
