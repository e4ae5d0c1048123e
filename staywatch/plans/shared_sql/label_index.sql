CAST(CASE churn WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS DOUBLE) AS label_index
