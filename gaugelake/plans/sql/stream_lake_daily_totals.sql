SELECT event_date, device_type, count(*) AS reading_count,
    count(*) FILTER (status = 'ALERT') AS alert_count, count(DISTINCT device_id) AS device_count,
    avg(value) FILTER (isfinite(value) AND readings.unit = own_units.unit) AS mean_value
FROM lake_readings AS readings LEFT JOIN own_units USING (device_type)
GROUP BY ALL
