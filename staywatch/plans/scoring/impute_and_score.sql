WITH medians AS (
    SELECT slot, list(value ORDER BY value)[(count(*) + 1) // 2] AS median
    FROM (SELECT {{slots_and_values}} FROM ({{training_rows}}))
    WHERE isfinite(value)
    GROUP BY slot
), saved AS (
    SELECT list(coalesce(median, 0) ORDER BY slot) AS fills FROM ({{feature_slots}}) LEFT JOIN medians USING (slot)
), forest_input AS (
    SELECT customer_id, model_name,
           (16 - len(list_filter({{raw_features}}, lambda x: isfinite(x))))::INTEGER AS filled,
           list_transform({{raw_features}}, lambda x, i: if(isfinite(x), x, fills[i])) AS cells,
           list_transform(cells, lambda x, i: x / feature_std[i]) AS features
    FROM (SELECT DISTINCT * FROM subscribers), saved, forest_models
    WHERE model_name = 'live' AND filled BETWEEN 1 AND 15
)
SELECT customer_id,
       cells[1]::BIGINT AS account_length, cells[2]::BIGINT AS area_code, cells[3]::BIGINT AS number_vmail_messages,
       cells[4] AS total_day_minutes, cells[5]::BIGINT AS total_day_calls, cells[6] AS total_day_charge,
       cells[7] AS total_eve_minutes, cells[8]::BIGINT AS total_eve_calls, cells[9] AS total_eve_charge,
       cells[10] AS total_night_minutes, cells[11]::BIGINT AS total_night_calls, cells[12] AS total_night_charge,
       cells[13] AS total_intl_minutes, cells[14]::BIGINT AS total_intl_calls, cells[15] AS total_intl_charge,
       cells[16] AS customer_service_calls,
       filled, p_leave, prediction
FROM ({{forest_scores}})
