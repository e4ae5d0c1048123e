SELECT topic_partition, CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS sent_day, count(*) AS records,
       count(*) - count(payload) AS null_payloads, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM topic_records
GROUP BY topic_partition, sent_day
