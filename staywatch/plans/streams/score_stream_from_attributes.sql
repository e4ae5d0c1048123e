WITH forest_input AS (
    SELECT record_id, customer_id, state, label_index, model_name, {{saved_scale_features}}
    FROM ({{messages}}) JOIN forest_models ON model_name = 'live'
    WHERE {{features_are_finite}}
)
SELECT record_id, customer_id, state, label_index, p_leave, prediction FROM ({{forest_scores}})
