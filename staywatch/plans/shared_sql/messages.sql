WITH texts AS (
    SELECT *, try(decode(payload)) AS body FROM topic_records
), objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS message FROM texts
), members AS (
    SELECT *, json_extract_string(message, [
        'state', 'account_length', 'area_code', 'international_plan', 'voice_mail_plan',
        'number_vmail_messages', 'total_day_minutes', 'total_day_calls', 'total_day_charge',
        'total_eve_minutes', 'total_eve_calls', 'total_eve_charge', 'total_night_minutes',
        'total_night_calls', 'total_night_charge', 'total_intl_minutes', 'total_intl_calls',
        'total_intl_charge', 'customer_service_calls', 'label_index'
    ]) AS m
    FROM objects
), named (record_id, customer_id, sent_at, payload, message, {{attributes}}, label_index) AS (
    SELECT record_id, customer_id, sent_at, payload, message, m[1], m[2], m[3], m[4], m[5], m[6], m[7],
           m[8], m[9], m[10], m[11], m[12], m[13], m[14], m[15], m[16], m[17], m[18], m[19], m[20]
    FROM members
)
SELECT record_id, customer_id, sent_at, payload, message IS NULL AS malformed,
       state, international_plan, voice_mail_plan, {{numbers_from_text}},
       CASE WHEN json_type(message, '$.features') = 'ARRAY'
            THEN try_cast(json_extract_string(message, '$.features[*]') AS DOUBLE[]) END AS features,
       coalesce(len(features) = 16 AND len(list_filter(features, lambda x: isfinite(x))) = 16, false) AS scorable
FROM named
