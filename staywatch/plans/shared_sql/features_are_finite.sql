len(list_filter({{raw_features}}, lambda x: isfinite(x))) = 16
