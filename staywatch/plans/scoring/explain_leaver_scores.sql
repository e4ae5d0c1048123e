WITH RECURSIVE forest_input AS (
    SELECT customer_id, model_name, {{saved_scale_features}}
    FROM ({{scorable_subscribers}}) JOIN forest_models ON model_name = 'live'
), {{forest_walk}}, credits AS (
    SELECT row_no, split_slot AS slot, leave_share - share_before AS credit
    FROM walk JOIN tree_nodes USING (tree_id, node)
    WHERE split_slot IS NOT NULL
    UNION ALL
    SELECT row_no, unnest(range(16)), 0 FROM numbered
), contributions AS (
    SELECT row_no, slot, sum(credit) / (SELECT count(*) FROM forest_trees WHERE model_name = 'live') AS contribution
    FROM credits
    GROUP BY row_no, slot
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY contribution DESC, slot) = 1
)
SELECT customer_id, p_leave, feature AS top_feature, contribution
FROM numbered JOIN scores USING (row_no) JOIN contributions USING (row_no) JOIN ({{feature_slots}}) USING (slot)
WHERE p_leave > 0.5
