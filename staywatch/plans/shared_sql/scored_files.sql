WITH forest_input AS (SELECT *, 'live' AS model_name FROM ({{prepared_scoring_rows}}))
FROM ({{forest_scores}})
