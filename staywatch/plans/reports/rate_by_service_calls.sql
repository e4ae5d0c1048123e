SELECT if(isfinite(customer_service_calls), customer_service_calls, NULL) AS customer_service_calls,
       {{leaver_counts}}, {{leave_rate}}
FROM ({{stored}})
GROUP BY 1
