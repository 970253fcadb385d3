SELECT event_date, device_type, count(*) AS row_count
FROM (
    SELECT event_date, device_type FROM lake_readings
    UNION ALL
    SELECT event_date, device_type FROM accepted
)
GROUP BY event_date, device_type
