WITH forest_input AS (
    SELECT file_name, state, account_length, {{label_index}}, model_name, {{saved_scale_features}}
    FROM ({{scoring_rows}}) JOIN forest_models ON model_name = 'live'
    WHERE {{features_are_finite}}
)
SELECT file_name, state, account_length, label_index, p_leave, prediction FROM ({{forest_scores}})
