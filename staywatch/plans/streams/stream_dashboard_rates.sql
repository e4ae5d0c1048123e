WITH charted AS MATERIALIZED ({{scored_messages}})
SELECT *, {{leave_rate}} FROM ({{chart_bars}})
