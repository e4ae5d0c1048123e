COLUMNS('^(total_.*_minutes|total_.*_charge|customer_service_calls|label_index)$')
