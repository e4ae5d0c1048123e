WITH known AS (
    SELECT DISTINCT {{attributes}}, churn FROM ({{training_rows}}) WHERE {{is_complete}}
), codes AS (
    SELECT field, category, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, category) - 1 AS code
    FROM known UNPIVOT (category FOR field IN (state, international_plan, voice_mail_plan))
    GROUP BY field, category
), found AS (
    SELECT field, category, count(*) AS total
    FROM ({{scoring_rows}})
        UNPIVOT INCLUDE NULLS (category FOR field IN (state, international_plan, voice_mail_plan))
    GROUP BY field, category
)
SELECT field, category, total, code IS NOT NULL AS seen,
       coalesce(code, (SELECT count(*) FROM codes WHERE codes.field = found.field))::DOUBLE AS category_index
FROM found LEFT JOIN codes USING (field, category)
