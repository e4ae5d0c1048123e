SELECT count(*) AS staying FROM prediction_docs WHERE prediction = 0
