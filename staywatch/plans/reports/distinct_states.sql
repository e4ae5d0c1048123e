SELECT DISTINCT state FROM prediction_docs
