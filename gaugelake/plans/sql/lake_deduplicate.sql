SELECT *, count(*) OVER (PARTITION BY device_id, device_type, event_time) AS versions
FROM (SELECT *, count(*) AS copies FROM lake_readings GROUP BY ALL)
