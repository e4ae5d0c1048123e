SELECT subscribing_rate AS rate FROM ({{headline}})
