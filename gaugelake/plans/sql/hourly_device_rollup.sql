SELECT device_id, device_type, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
    count(*) AS reading_count, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
    last(value ORDER BY event_time, value) AS latest_value,
    count(*) FILTER (status = 'ALERT') AS alert_count
FROM usable
GROUP BY ALL
