SELECT prediction, probability[1] AS p_stay, probability[2] AS p_leave FROM prediction_docs WHERE prediction = 1
