SELECT device_type, readings.unit, types.unit AS expected_unit, count(*) AS reading_count,
    count(DISTINCT device_id) AS device_count, min(event_time) AS first_time,
    max(event_time) AS last_time
FROM lake_readings AS readings JOIN device_types AS types USING (device_type)
WHERE readings.unit <> types.unit
GROUP BY ALL
