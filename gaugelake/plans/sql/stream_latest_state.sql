SELECT device_id, device_type, event_time, value, unit, status,
    count(*) OVER (PARTITION BY device_id) AS message_count
FROM accepted
WHERE event_time <= msg_timestamp + INTERVAL 24 HOURS
QUALIFY row_number() OVER (
    PARTITION BY device_id
    ORDER BY event_time DESC, msg_timestamp DESC, msg_partition DESC, msg_offset DESC
) = 1
