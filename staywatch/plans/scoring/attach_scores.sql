WITH wanted AS (
    SELECT customer_id, {{label_index}}, {{raw_features}} AS features
    FROM subscribers
    WHERE {{features_are_finite}}
), scores AS (
    SELECT doc_id, prediction, p_leave, label_index AS label, {{raw_features}} AS features
    FROM ({{stored}})
    WHERE prediction IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY features, label_index ORDER BY stored_at DESC, doc_id DESC) = 1
)
SELECT customer_id, label_index, doc_id, prediction, p_leave
FROM wanted JOIN scores ON wanted.features = scores.features AND label_index IS NOT DISTINCT FROM label
