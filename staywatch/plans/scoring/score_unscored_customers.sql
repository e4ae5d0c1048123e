WITH forest_input AS (
    SELECT customer_id, state, model_name, {{saved_scale_features}}
    FROM ({{scorable_subscribers}})
    ANTI JOIN (SELECT customer_id FROM prediction_docs WHERE prediction IN (0, 1)) USING (customer_id)
    JOIN forest_models ON model_name = 'live'
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, state, p_leave, prediction FROM ({{forest_scores}})
