WITH forest_input AS (
    SELECT DISTINCT {{attributes}}, churn AS label, {{label_index}}, model_name, {{saved_scale_features}}
    FROM ({{scoring_rows}}) JOIN forest_models ON model_name = 'live'
    WHERE {{features_are_finite}}
)
SELECT {{attributes}}, label, label_index, p_stay, p_leave, prediction FROM ({{forest_scores}})
