WITH both_lakes AS (
    SELECT event_date, device_type, NULL AS firmware, NULL AS battery
    FROM lake_readings
    UNION ALL
    SELECT event_date, device_type, object ->> 'firmware',
        CASE WHEN json_type(object, 'battery') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (object ->> 'battery')::DOUBLE END
    FROM accepted
)
SELECT event_date, device_type, coalesce(firmware, '') AS firmware, count(*) AS reading_count,
    count(*) FILTER (isfinite(battery)) AS battery_count,
    min(battery) FILTER (isfinite(battery)) AS min_battery
FROM both_lakes
GROUP BY ALL
