SELECT state, {{leaver_counts}}, count(*) FILTER (prediction = 0) AS stayers, {{leave_rate}}
FROM ({{scored_files}})
GROUP BY state
