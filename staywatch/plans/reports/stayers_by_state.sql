SELECT state, count(*) AS stayers FROM prediction_docs WHERE prediction = 0 GROUP BY state
