SELECT first(msg_partition ORDER BY msg_timestamp, msg_partition, msg_offset) AS msg_partition,
    first(msg_offset ORDER BY msg_timestamp, msg_partition, msg_offset) AS msg_offset,
    count(*) AS copies, count(DISTINCT msg_partition) AS partition_count,
    min(msg_timestamp) AS first_sent, max(msg_timestamp) AS last_sent,
    octet_length(msg_value) AS payload_bytes
FROM sensor_messages
WHERE msg_value IS NOT NULL
GROUP BY msg_value
HAVING count(*) >= 2
