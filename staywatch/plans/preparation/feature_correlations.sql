WITH variables AS (
    FROM ({{feature_slots}}) UNION ALL SELECT 'label_index', 16
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, {{raw_features}} || [label_index] AS vector
    FROM ({{usable_subscribers}})
), observed AS (
    SELECT row_no, unnest(range(17)) AS slot, unnest(vector) AS value FROM numbered
), measured AS (
    SELECT a.slot AS slot_a, b.slot AS slot_b, corr(a.value, b.value) AS correlation
    FROM observed AS a JOIN observed AS b ON a.row_no = b.row_no AND a.slot < b.slot
    GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT a.feature AS variable_a, b.feature AS variable_b, correlation
FROM variables AS a
JOIN variables AS b ON a.slot < b.slot
LEFT JOIN measured ON slot_a = a.slot AND slot_b = b.slot
