SELECT if(prediction = 1, 'leavers_by_state', 'stayers_by_state') AS report,
       coalesce(state, 'null') AS entry_key, count(*)::DOUBLE AS entry_value
FROM prediction_docs
WHERE prediction IN (0, 1)
GROUP BY ALL
UNION ALL
SELECT 'rate_by_intl_plan', plan, {{leave_rate}}
FROM (SELECT coalesce(international_plan, 'null') AS plan, {{leaver_counts}} FROM prediction_docs GROUP BY 1)
