WITH unscaled AS ({{usable_subscribers}})
SELECT customer_id, label_index, {{slot_columns}} FROM ({{scaled_by_own_spread}})
