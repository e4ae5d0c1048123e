WITH forest_input AS (SELECT *, 'live' AS model_name FROM ({{messages}}) WHERE scorable)
FROM ({{forest_scores}})
