WITH per_type AS (
    SELECT device_id, device_type, count(*) AS readings, max(event_time) AS last_time
    FROM lake_readings
    GROUP BY ALL
)
SELECT device_id, devices.device_type AS registered_type,
    first(per_type.device_type ORDER BY readings DESC, per_type.device_type) AS reported_type,
    coalesce(sum(readings), 0)::BIGINT AS reading_count, max(last_time) AS last_time,
    CASE
        WHEN registered_type IS NULL THEN 'unregistered'
        WHEN reading_count = 0 THEN 'silent'
        WHEN bool_or(per_type.device_type <> devices.device_type) THEN 'type_conflict'
        ELSE 'ok'
    END AS finding
FROM devices FULL JOIN per_type USING (device_id)
GROUP BY device_id, devices.device_type
