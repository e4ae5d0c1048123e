-- Ten buckets for each `slot` of `observed`, whose rows have a `value` and a `prediction`.
WITH RECURSIVE ladder AS (
    SELECT slot, value, {{leaver_counts}},
           sum(count(*)) OVER (PARTITION BY slot ORDER BY value) AS rows_so_far,
           greatest(1, (sum(count(*)) OVER (PARTITION BY slot) + 5) // 10) AS step
    FROM observed
    GROUP BY slot, value
), starts AS (
    SELECT DISTINCT slot, 0 AS bucket, 0::HUGEINT AS rows_before FROM ladder
    UNION ALL
    SELECT slot, bucket + 1, min(rows_so_far)
    FROM starts JOIN ladder USING (slot)
    WHERE bucket < 9 AND rows_so_far >= rows_before + step
    GROUP BY slot, bucket
), placed AS (
    SELECT slot, value, total, leavers, max(bucket) AS bucket
    FROM ladder JOIN starts USING (slot)
    WHERE rows_before < rows_so_far
    GROUP BY ALL
)
SELECT slot, bucket, min(value) AS lo, max(value) AS hi, sum(total)::BIGINT AS total, sum(leavers)::BIGINT AS leavers
FROM placed
GROUP BY slot, bucket
