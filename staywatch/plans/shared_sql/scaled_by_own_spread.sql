-- The rows of `unscaled` with `features`, divided by their own sample deviations.
WITH deviations AS (
    SELECT slot, CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS deviation
    FROM (SELECT {{slots_and_values}} FROM unscaled)
    GROUP BY slot
)
SELECT * EXCLUDE (scale), list_transform({{raw_features}}, lambda x, i: coalesce(x / scale[i], 0)) AS features
FROM (SELECT *, (SELECT list(deviation ORDER BY slot) FROM deviations) AS scale FROM unscaled)
