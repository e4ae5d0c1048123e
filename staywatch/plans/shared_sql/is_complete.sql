COLUMNS(*) IS NOT NULL AND NOT list_contains({{raw_features}}, 'NaN'::DOUBLE)
