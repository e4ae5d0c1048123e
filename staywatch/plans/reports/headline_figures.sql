SELECT total_clients, prediction_0, prediction_1, subscribing_rate, unsubscribing_rate FROM ({{headline}})
