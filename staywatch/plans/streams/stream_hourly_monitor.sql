SELECT to_timestamp(floor(epoch(topic_records.sent_at) / 3600) * 3600) AS hour_start,
       count(*) AS records, count(prediction) AS scored, records - scored AS rejected,
       count(*) FILTER (prediction = 1) AS leavers,
       ((20000 * leavers + scored) // greatest(2 * scored, 1)) / 100 AS leave_rate,
       count(*) FILTER (label_index IN (0, 1)) AS labelled,
       avg((prediction = label_index)::DOUBLE) FILTER (label_index IN (0, 1)) AS accuracy
FROM topic_records LEFT JOIN ({{scored_messages}}) USING (record_id)
GROUP BY hour_start
