SELECT record_id, customer_id, {{attributes}}, label_index, prediction, p_stay, p_leave FROM ({{scored_messages}})
