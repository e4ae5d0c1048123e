list_transform({{raw_features}}, lambda x, i: x / feature_std[i]) AS features
