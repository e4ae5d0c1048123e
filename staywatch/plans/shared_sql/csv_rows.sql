-- The typed data rows of the line table `lines`.
SELECT line_id, file_name, {{attributes}}, churn
FROM (
    SELECT line_id, file_name, state, international_plan, voice_mail_plan, churn, {{numbers_from_text}}
    FROM (
        SELECT line_id, file_name, c[1], c[2], c[3], c[4], c[5], c[6], c[7], c[8], c[9], c[10],
               c[11], c[12], c[13], c[14], c[15], c[16], c[17], c[18], c[19], c[20]
        FROM (
            SELECT *, list_transform({{line_cells}}, lambda cell: nullif(cell, '')) AS c
            FROM lines
            WHERE line_no != 1 AND NOT regexp_full_match(line_text, ' *')
        )
    ) AS cells (line_id, file_name, {{attributes}}, churn)
)
