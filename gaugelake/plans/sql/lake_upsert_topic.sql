SELECT *
FROM lake_readings ANTI JOIN accepted USING (device_id, device_type, event_time)
UNION ALL
SELECT device_id, device_type, value, unit, status, event_time, event_date
FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY device_id, device_type, event_time
    ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC
) = 1
