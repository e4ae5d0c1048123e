SELECT record_id, malformed, {{attributes}}, label_index, len(features)::INTEGER AS feature_count, {{slot_columns}}
FROM ({{messages}})
