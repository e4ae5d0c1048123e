-- For WITH RECURSIVE: every step that a row of `forest_input` takes through the trees of its `model_name`.
tree_nodes AS MATERIALIZED (
    SELECT *, leave_count / (stay_count + leave_count) AS leave_share
    FROM (
        SELECT model_name, tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
        FROM forest_trees
    )
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM forest_input
), walk AS (
    SELECT row_no, features, tree_id, node, NULL::INTEGER AS split_slot, NULL::DOUBLE AS share_before
    FROM numbered JOIN tree_nodes USING (model_name)
    WHERE node = 0
    UNION ALL
    SELECT row_no, features, tree_id, if(features[slot + 1] <= threshold, left_child, right_child), slot, leave_share
    FROM walk JOIN tree_nodes USING (tree_id, node)
    WHERE slot >= 0
), scores AS (
    SELECT row_no, avg(leave_share ORDER BY tree_id) AS p_leave
    FROM walk JOIN tree_nodes USING (tree_id, node)
    WHERE slot < 0
    GROUP BY row_no
)
