WITH arrivals AS (
    SELECT topic_partition,
           coalesce(topic_offset - lag(topic_offset) OVER so_far - 1, 0) AS skipped,
           (epoch_us(max(sent_at) OVER so_far) - epoch_us(sent_at)) // 1000000 AS delay
    FROM topic_records
    WINDOW so_far AS (PARTITION BY topic_partition ORDER BY topic_offset)
)
SELECT topic_partition, count(*) AS records, sum(skipped)::BIGINT AS missing_offsets,
       count(*) FILTER (delay > 60) AS late_records, max(delay) AS longest_delay_seconds
FROM arrivals
GROUP BY topic_partition
