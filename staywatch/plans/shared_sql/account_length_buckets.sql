WITH observed AS (
    SELECT 0 AS slot, account_length AS value, prediction FROM ({{stored}}) WHERE account_length IS NOT NULL
)
FROM ({{equal_size_buckets}})
