unnest(range(16)) AS slot, unnest({{raw_features}}) AS value
