WITH unscaled AS (
    SELECT DISTINCT {{attributes}}, churn AS label, {{label_index}}
    FROM ({{scoring_rows}})
    WHERE COLUMNS(*) IS NOT NULL AND {{features_are_finite}}
)
FROM ({{scaled_by_own_spread}})
