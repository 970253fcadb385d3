WITH instants AS (
    SELECT device_id, event_time, arg_max(status, severity) AS status
    FROM (FROM lake_readings UNION ALL BY NAME FROM accepted) JOIN severities USING (status)
    GROUP BY device_id, event_time
),
changes AS (
    FROM instants
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY device_id ORDER BY event_time)
)
SELECT device_id, event_time AS valid_from,
    lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS valid_to, status
FROM changes
