SELECT probability[2] AS p_leave FROM prediction_docs
