SELECT {{attributes}}, churn FROM ({{training_rows}})
