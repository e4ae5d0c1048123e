WITH charted AS ({{stored}}), bars AS (
    SELECT chart, category, calls AS lo, calls AS hi, total, leavers FROM ({{chart_bars}})
    UNION ALL
    SELECT 'account_length', NULL, lo, hi, total, leavers FROM ({{account_length_buckets}})
)
SELECT *, {{leave_rate}} FROM bars
