WITH stored AS ({{stored}}), forest_input AS (
    SELECT doc_id, model_name, {{saved_scale_features}}
    FROM stored JOIN forest_models ON model_name = 'candidate'
    WHERE {{features_are_finite}}
)
SELECT doc_id, stored.prediction AS old_prediction, fresh.prediction IS NOT NULL AS rescored,
       coalesce(fresh.prediction, stored.prediction) AS prediction,
       coalesce(fresh.p_leave, stored.p_leave) AS p_leave
FROM stored LEFT JOIN ({{forest_scores}}) AS fresh USING (doc_id)
