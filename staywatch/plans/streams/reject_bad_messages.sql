SELECT record_id,
       CASE WHEN malformed THEN 'malformed' WHEN features IS NULL THEN 'no_features'
            WHEN len(features) != 16 THEN 'wrong_length' ELSE 'bad_feature' END AS reason,
       octet_length(payload) AS payload_bytes
FROM ({{messages}})
WHERE NOT scorable
