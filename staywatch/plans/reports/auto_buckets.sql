WITH observed AS (
    FROM (SELECT {{slots_and_values}}, prediction FROM ({{stored}})) WHERE isfinite(value)
)
SELECT feature, bucket, lo, hi, total, leavers, {{leave_rate}}
FROM ({{equal_size_buckets}}) JOIN ({{feature_slots}}) USING (slot)
