WITH trials AS (
    SELECT unnest(range(101)) AS threshold_pct, p_leave, label_index FROM ({{judged_scores}})
), flags AS (
    SELECT threshold_pct, label_index, (p_leave > threshold_pct / 100)::DOUBLE AS flag
    FROM range(101) AS thresholds (threshold_pct) LEFT JOIN trials USING (threshold_pct)
)
SELECT threshold_pct::INTEGER AS threshold_pct,
       count(*) FILTER (flag = 1) AS flagged,
       count(*) FILTER (flag = 1 AND label_index = 1) AS caught,
       avg(label_index) FILTER (flag = 1) AS leave_precision,
       avg(flag) FILTER (label_index = 1) AS leave_recall,
       avg((flag = label_index)::DOUBLE) AS accuracy
FROM flags
GROUP BY threshold_pct
