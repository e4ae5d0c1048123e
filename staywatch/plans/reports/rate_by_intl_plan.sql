SELECT international_plan, {{leaver_counts}}, {{leave_rate}} FROM prediction_docs GROUP BY international_plan
