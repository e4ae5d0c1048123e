WITH judged AS (
    SELECT *, 1 + 10 * (row_number() OVER (ORDER BY p_leave DESC, doc_id) - 1) // count(*) OVER () AS decile
    FROM ({{judged_scores}})
)
SELECT decile::INTEGER AS decile, count(*) AS total, count(*) FILTER (label_index = 1) AS left_rows,
       min(p_leave) AS min_p_leave,
       avg(label_index) / (SELECT nullif(avg(label_index), 0) FROM judged) AS lift,
       sum(sum(label_index)) OVER (ORDER BY decile) / (SELECT nullif(sum(label_index), 0) FROM judged) AS gain
FROM judged
GROUP BY decile
