WITH RECURSIVE {{forest_walk}}
SELECT * EXCLUDE (row_no), 1 - p_leave AS p_stay, CAST(p_leave > 0.5 AS DOUBLE) AS prediction
FROM numbered JOIN scores USING (row_no)
