WITH spelled AS (
    SELECT state, prediction, if(isfinite(customer_service_calls), abs(customer_service_calls)::VARCHAR, NULL) AS shortest,
           replace(split_part(shortest, 'e', 1), '.', '') AS digits,
           try_cast(split_part(shortest, 'e', 2) AS INTEGER) AS power,
           if(customer_service_calls < 0, '-', '') || CASE
               WHEN power IS NULL THEN shortest
               WHEN power < 0 THEN '0.' || repeat('0', -power - 1) || digits
               ELSE rpad(digits, power + 1, '0') || '.0'
           END AS calls
    FROM ({{stored}})
), keyed AS (
    SELECT prediction, unnest(['rate_by_state', 'rate_by_service_calls']) AS report, unnest([state, calls]) AS key
    FROM spelled
), bars AS (
    SELECT report, coalesce(key, 'null') AS entry_key, {{leaver_counts}} FROM keyed GROUP BY ALL
    UNION ALL
    SELECT 'rate_by_account_length', lo || '-' || hi, total, leavers FROM ({{account_length_buckets}})
)
SELECT report, entry_key, leave_rate AS entry_value FROM (SELECT *, {{leave_rate}} FROM bars)
