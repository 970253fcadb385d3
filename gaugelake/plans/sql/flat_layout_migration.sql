SELECT device_id, device_type, event_time, value, unit, status,
    (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
    CASE
        WHEN (device_id <> '' AND device_type IN (SELECT device_type FROM own_units)
            AND status IN ('OK', 'WARN', 'ALERT') AND event_time IS NOT NULL AND value IS NOT NULL
            AND unit IS NOT NULL) IS NOT TRUE THEN 'rejected'
        WHEN is_stored THEN 'already_stored'
        ELSE 'migrated'
    END AS outcome
FROM flat_readings
NATURAL LEFT JOIN (SELECT DISTINCT * EXCLUDE (event_date), true AS is_stored FROM lake_readings)
