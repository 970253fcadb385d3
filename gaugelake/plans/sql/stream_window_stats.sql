SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start, device_type,
    count(*) AS reading_count, count(*) FILTER (status = 'ALERT') AS alert_count,
    min(usable_value) AS min_value, max(usable_value) AS max_value, avg(usable_value) AS mean_value
FROM (SELECT *, if(isfinite(value) AND unit = own_unit, value, NULL) AS usable_value FROM accepted)
WHERE event_time BETWEEN msg_timestamp - INTERVAL 1 HOUR AND msg_timestamp + INTERVAL 1 HOUR
GROUP BY ALL
