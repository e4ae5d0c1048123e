-- The bars by state, plan and service calls over the rows of `charted`.
SELECT 'state' AS chart, state AS category, NULL::DOUBLE AS calls, {{leaver_counts}}
FROM charted GROUP BY 2
UNION ALL
SELECT 'international_plan', international_plan, NULL, {{leaver_counts}}
FROM charted GROUP BY 2
UNION ALL
SELECT 'customer_service_calls', NULL, if(isfinite(customer_service_calls), customer_service_calls, NULL),
       {{leaver_counts}}
FROM charted GROUP BY 3
