WITH observed AS (
    FROM (
        SELECT true AS in_base, {{slots_and_values}} FROM subscribers
        UNION ALL
        SELECT false, {{slots_and_values}} FROM ({{messages}})
    )
    WHERE isfinite(value)
), sizes AS (
    SELECT slot, count(*) FILTER (in_base) AS base_rows, count(*) FILTER (NOT in_base) AS topic_rows,
           list(value ORDER BY value) FILTER (in_base) AS ascending
    FROM observed
    GROUP BY slot
), deciles AS MATERIALIZED (
    SELECT slot, base_rows, topic_rows,
           list_transform(range(1, 10), lambda k: ascending[(k * base_rows + 9) // 10]) AS cuts
    FROM sizes
), bins AS (
    SELECT slot, base_rows, topic_rows,
           greatest(count(*) FILTER (in_base) / greatest(base_rows, 1), 0.0001) AS b,
           greatest(count(*) FILTER (NOT in_base) / greatest(topic_rows, 1), 0.0001) AS l
    FROM observed JOIN deciles USING (slot)
    GROUP BY slot, base_rows, topic_rows, len(list_filter(cuts, lambda cut: cut < value))
)
SELECT feature, coalesce(max(base_rows), 0) AS base_rows, coalesce(max(topic_rows), 0) AS topic_rows,
       sum((l - b) * ln(l / b)) FILTER (base_rows > 0 AND topic_rows > 0) AS psi
FROM ({{feature_slots}}) LEFT JOIN bins USING (slot)
GROUP BY feature
