SELECT event_date, device_type, count(*) FILTER (is_registered) AS kept_rows,
    count(*) FILTER (NOT is_registered) AS removed_rows,
    count(DISTINCT device_id) FILTER (NOT is_registered) AS removed_devices
FROM (SELECT *, device_id IN (SELECT device_id FROM devices) AS is_registered FROM lake_readings)
GROUP BY ALL
