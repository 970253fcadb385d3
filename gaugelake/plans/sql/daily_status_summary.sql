SELECT ['day_type', 'day', 'type', 'total'][grouping(event_date, readings.device_type) + 1] AS level,
    coalesce(event_date::VARCHAR, '*') AS day, coalesce(readings.device_type, '*') AS device_type,
    count(*) AS reading_count, count(*) FILTER (status = 'OK') AS ok_count,
    count(*) FILTER (status = 'WARN') AS warn_count,
    count(*) FILTER (status = 'ALERT') AS alert_count, count(DISTINCT device_id) AS device_count,
    count(DISTINCT device_id) FILTER (status = 'ALERT') AS alerting_devices
FROM lake_readings AS readings
GROUP BY CUBE (event_date, readings.device_type)
HAVING count(*) > 0
