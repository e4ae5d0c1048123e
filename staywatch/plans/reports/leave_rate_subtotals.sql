SELECT grouping(state, international_plan, voice_mail_plan)::INTEGER AS rolled_up,
       state, international_plan, voice_mail_plan, {{leaver_counts}}, {{leave_rate}}
FROM prediction_docs
GROUP BY CUBE (state, international_plan, voice_mail_plan)
HAVING count(*) > 0
