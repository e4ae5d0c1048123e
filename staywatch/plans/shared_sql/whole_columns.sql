COLUMNS('^(account_length|area_code|number_vmail_messages|total_.*_calls)$')
