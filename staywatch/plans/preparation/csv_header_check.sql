WITH headers AS (
    SELECT file_name,
           list_transform({{line_cells}}, lambda cell: replace(lower(cell), ' ', '_')) AS found,
           regexp_split_to_array('{{attributes}}, churn', ',\s+') AS expected
    FROM training_csv
    WHERE line_no = 1
)
SELECT file_name,
       array_to_string(found, ',') AS names,
       len(found)::INTEGER AS name_count,
       len(list_filter(expected, lambda name, i: name IS DISTINCT FROM found[i]))::INTEGER AS mismatches,
       list_unique(found) < len(found) AS has_collision
FROM headers
