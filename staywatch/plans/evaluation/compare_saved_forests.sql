WITH labelled AS MATERIALIZED (
    SELECT *, row_number() OVER () AS subscriber_no FROM ({{usable_subscribers}})
), forest_input AS (
    SELECT subscriber_no, label_index, model_name, {{saved_scale_features}}
    FROM labelled JOIN forest_models ON model_name IN ('live', 'candidate')
), judged AS (
    SELECT *, prediction = label_index AS is_right,
           count(*) FILTER (prediction = label_index) OVER (PARTITION BY subscriber_no) AS models_right
    FROM ({{forest_scores}})
)
SELECT model_name, count(is_right) AS judged, count(*) FILTER (prediction = 1) AS leavers,
       count(*) FILTER (is_right) AS correct, count(*) FILTER (is_right AND models_right = 1) AS only_correct,
       avg(is_right::DOUBLE) AS accuracy
FROM forest_models LEFT JOIN judged USING (model_name)
GROUP BY model_name
