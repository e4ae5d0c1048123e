WITH observed AS (SELECT {{slots_and_values}} FROM subscribers)
SELECT feature, slot,
       count(observed.slot) - count(value) AS null_rows,
       count(*) FILTER (NOT isfinite(value)) AS non_finite_rows,
       count(*) FILTER (isfinite(value)) AS finite_rows,
       min(value) FILTER (isfinite(value)) AS minimum,
       max(value) FILTER (isfinite(value)) AS maximum,
       avg(value) FILTER (isfinite(value)) AS mean,
       stddev_samp(value) FILTER (isfinite(value)) AS std_dev
FROM ({{feature_slots}}) LEFT JOIN observed USING (slot)
GROUP BY feature, slot
