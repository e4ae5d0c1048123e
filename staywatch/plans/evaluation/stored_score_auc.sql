-- From the sum of the leavers' ranks, with tied scores sharing their middle rank.
WITH judged AS ({{judged_scores}}), grouped AS (
    SELECT false AS overall, state, p_leave, label_index FROM judged
    UNION ALL
    SELECT true, NULL, p_leave, label_index FROM judged
), ranked AS (
    SELECT overall, state, label_index, (rank() OVER by_score + count(*) OVER by_score) / 2 AS middle_rank
    FROM grouped
    WINDOW by_score AS (PARTITION BY overall, state ORDER BY p_leave)
    UNION ALL
    SELECT true, NULL, NULL, NULL
)
SELECT overall, state,
       count(*) FILTER (label_index = 1) AS left_rows,
       count(*) FILTER (label_index = 0) AS stayed_rows,
       (sum(middle_rank * label_index) - left_rows * (left_rows + 1) / 2) / nullif(left_rows * stayed_rows, 0) AS auc
FROM ranked
GROUP BY overall, state
