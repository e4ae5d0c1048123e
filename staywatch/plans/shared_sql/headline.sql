SELECT count(*) AS total_clients,
       count(*) FILTER (prediction = 0) AS prediction_0,
       count(*) FILTER (prediction = 1) AS prediction_1,
       ((20000 * prediction_0 + total_clients) // greatest(2 * total_clients, 1)) / 100 AS subscribing_rate,
       ((20000 * prediction_1 + total_clients) // greatest(2 * total_clients, 1)) / 100 AS unsubscribing_rate
FROM prediction_docs
