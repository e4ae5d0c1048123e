SELECT prediction_0, prediction_1 FROM ({{headline}})
