WITH instants AS (
    SELECT device_id, device_type, event_time, bool_or(status = 'ALERT') AS alerting,
        max(value) FILTER (status = 'ALERT' AND isfinite(value) AND readings.unit = own_units.unit)
            AS peak
    FROM lake_readings AS readings LEFT JOIN own_units USING (device_type)
    GROUP BY ALL
),
compared AS (
    SELECT *,
        (lag(alerting) OVER in_order
            AND event_time <= lag(event_time) OVER in_order + INTERVAL 6 HOURS) IS NOT TRUE AS opens,
        CASE WHEN NOT lead(alerting) OVER in_order THEN lead(event_time) OVER in_order END AS cleared
    FROM instants
    WINDOW in_order AS (PARTITION BY device_id, device_type ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY device_id, device_type ORDER BY event_time) AS episode
    FROM compared
    WHERE alerting
)
SELECT device_id, device_type, min(event_time) AS started_at, max(event_time) AS last_alert_at,
    count(*) AS instant_count, max(peak) AS peak_value, last(cleared ORDER BY event_time) AS cleared_at
FROM numbered
GROUP BY device_id, device_type, episode
