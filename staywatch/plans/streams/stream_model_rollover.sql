WITH forest_input AS (
    SELECT record_id, features,
           if(sent_at < TIMESTAMPTZ '2025-04-04 00:00:00+00', 'live', 'candidate') AS model_name
    FROM ({{messages}})
    WHERE scorable
)
SELECT record_id, model_name, p_leave, prediction FROM ({{forest_scores}})
