WITH forest_input AS (
    SELECT customer_id, state, label_index, model_name, {{saved_scale_features}}
    FROM ({{scorable_subscribers}}) JOIN forest_models ON model_name = 'live'
)
SELECT customer_id, state, label_index, p_leave, prediction FROM ({{forest_scores}})
