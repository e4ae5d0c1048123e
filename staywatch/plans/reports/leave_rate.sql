SELECT unsubscribing_rate AS rate FROM ({{headline}})
