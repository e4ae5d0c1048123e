SELECT bucket, lo, hi, lo || '-' || hi AS range_label, total, leavers, {{leave_rate}}
FROM ({{account_length_buckets}})
