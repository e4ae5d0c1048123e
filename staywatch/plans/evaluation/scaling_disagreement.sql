WITH complete AS (
    FROM ({{messages}}) JOIN forest_models ON model_name = 'live' WHERE scorable AND {{features_are_finite}}
), forest_input AS (
    SELECT record_id, sent_at, model_name, true AS as_sent, features FROM complete
    UNION ALL
    SELECT record_id, sent_at, model_name, false, {{saved_scale_features}} FROM complete
), scored AS MATERIALIZED ({{forest_scores}})
SELECT CAST(make_timestamp(epoch_us(sent.sent_at)) AS DATE) AS sent_day, count(*) AS total,
       count(*) FILTER (sent.prediction = 1) AS leavers_as_sent,
       count(*) FILTER (saved.prediction = 1) AS leavers_saved_scale,
       count(*) FILTER (sent.prediction != saved.prediction) AS disagreements,
       avg(abs(sent.p_leave - saved.p_leave)) AS mean_gap
FROM scored AS sent JOIN scored AS saved USING (record_id)
WHERE sent.as_sent AND NOT saved.as_sent
GROUP BY sent_day
