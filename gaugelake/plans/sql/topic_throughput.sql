WITH sized AS (
    SELECT msg_partition, time_bucket(INTERVAL 1 HOUR, msg_timestamp) AS hour_start,
        coalesce(octet_length(msg_value), 0) AS bytes,
        count(*) OVER (PARTITION BY msg_partition, time_bucket(INTERVAL 30 SECONDS, msg_timestamp))
            AS in_batch,
        count(*) OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, msg_timestamp)) AS in_hour
    FROM sensor_messages
)
SELECT msg_partition, hour_start, count(*) AS message_count, sum(bytes)::BIGINT AS payload_bytes,
    max(bytes) AS largest_bytes, max(in_batch) AS peak_batch_messages,
    count(*) / max(in_hour) AS hour_share
FROM sized
GROUP BY ALL
