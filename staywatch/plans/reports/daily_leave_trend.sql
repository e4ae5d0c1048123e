WITH days AS (
    SELECT state, stored_day, {{leaver_counts}}, {{leave_rate}} FROM ({{stored}}) GROUP BY state, stored_day
)
SELECT *, (sum(total) OVER week)::BIGINT AS week_total,
       ((20000 * sum(leavers) OVER week + week_total) // (2 * week_total)) / 100 AS week_leave_rate
FROM days
WINDOW week AS (PARTITION BY state ORDER BY stored_day RANGE INTERVAL 6 DAYS PRECEDING)
