SELECT state, {{leaver_counts}}, {{leave_rate}} FROM prediction_docs GROUP BY state
