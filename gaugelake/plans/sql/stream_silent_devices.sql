WITH heard AS (SELECT device_id, max(msg_timestamp) AS last_heard FROM accepted GROUP BY device_id)
SELECT device_id, device_type, last_heard,
    epoch_us((SELECT max(msg_timestamp) FROM sensor_messages)) - epoch_us(last_heard) AS silent_us
FROM devices LEFT JOIN heard USING (device_id)
WHERE last_heard IS NULL
    OR last_heard < (SELECT max(msg_timestamp) FROM sensor_messages) - INTERVAL 12 HOURS
