WITH data AS ({{training_rows}}), complete AS (
    SELECT line_id, row_number() OVER (PARTITION BY {{attributes}}, churn ORDER BY line_id) AS copy_no
    FROM data
    WHERE {{is_complete}}
)
SELECT training_csv.file_name,
       count(data.line_id) AS data_rows,
       count(data.line_id) - count(copy_no) AS incomplete_rows,
       count(*) FILTER (copy_no > 1) AS repeated_rows,
       count(*) FILTER (copy_no = 1) AS kept_rows
FROM training_csv LEFT JOIN data USING (line_id) LEFT JOIN complete USING (line_id)
GROUP BY 1
