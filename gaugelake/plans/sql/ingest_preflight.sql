SELECT start_mode, unnest(['iot_good_records', 'iot_dead_letter']) AS query_name, msg_partition,
    start_offset, skipped_count
FROM (
    SELECT 'earliest' AS start_mode, msg_partition, min(msg_offset) AS start_offset,
        0::BIGINT AS skipped_count
    FROM sensor_messages
    GROUP BY msg_partition
    UNION ALL
    SELECT 'latest', msg_partition, max(msg_offset) + 1, count(*)
    FROM sensor_messages
    GROUP BY msg_partition
)
