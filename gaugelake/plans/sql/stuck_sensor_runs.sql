WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY device_id, device_type ORDER BY event_time, value)
        - row_number() OVER (PARTITION BY device_id, device_type, value ORDER BY event_time) AS island
    FROM (SELECT DISTINCT device_id, device_type, event_time, value FROM usable)
)
SELECT device_id, device_type, min(event_time) AS run_start, max(event_time) AS run_end, value,
    count(*) AS point_count
FROM islands
GROUP BY device_id, device_type, value, island
HAVING point_count >= 6 AND run_end >= run_start + INTERVAL 3 HOURS
