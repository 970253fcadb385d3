WITH counts AS (
    SELECT event_date, device_type, device_id,
        count(DISTINCT event_time) FILTER (status = 'ALERT') AS alert_count,
        count(DISTINCT event_time) AS reading_count
    FROM lake_readings
    GROUP BY ALL
)
SELECT event_date, device_type,
    row_number() OVER (PARTITION BY event_date, device_type ORDER BY alert_count DESC, device_id)::INT
        AS place,
    device_id, alert_count, reading_count
FROM counts
WHERE alert_count > 0
QUALIFY place <= 10
