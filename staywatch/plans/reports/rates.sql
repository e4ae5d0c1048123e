SELECT subscribing_rate, unsubscribing_rate FROM ({{headline}})
