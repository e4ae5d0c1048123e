WITH forest_input AS (
    SELECT record_id, sent_at, label_index, features, unnest(['live', 'candidate']) AS model_name
    FROM ({{messages}})
    WHERE scorable
), paired AS (
    SELECT sent_at, label_index,
           max(prediction) FILTER (model_name = 'live') AS live,
           max(prediction) FILTER (model_name = 'candidate') AS candidate
    FROM ({{forest_scores}})
    GROUP BY record_id, sent_at, label_index
)
SELECT CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS sent_day, count(*) AS scored,
       count(*) FILTER (live = 1) AS live_leavers,
       count(*) FILTER (candidate = 1) AS candidate_leavers,
       count(*) FILTER (live != candidate) AS disagreements,
       count(*) FILTER (label_index IN (0, 1)) AS labelled,
       count(*) FILTER (live = label_index) AS live_correct,
       count(*) FILTER (candidate = label_index) AS candidate_correct
FROM paired
GROUP BY sent_day
