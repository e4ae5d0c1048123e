SELECT state, count(*) AS leavers FROM prediction_docs WHERE prediction = 1 GROUP BY state
