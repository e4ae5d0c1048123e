SELECT state, (row_number() OVER (PARTITION BY state ORDER BY p_leave DESC, customer_id))::INTEGER AS place,
       customer_id, doc_id, p_leave
FROM ({{latest_stored}})
WHERE prediction = 1 AND {{is_probability}}
QUALIFY place <= 100
