WITH instants AS (
    SELECT device_id, event_time AT TIME ZONE 'UTC' AS since, max(severity) AS severity
    FROM lake_readings JOIN severities USING (status)
    GROUP BY ALL
),
spans AS (
    SELECT *,
        least(lead(since) OVER (PARTITION BY device_id ORDER BY since), since + INTERVAL 6 HOURS)
            AS until
    FROM instants
),
parts AS (
    SELECT *, epoch_us(least(until, (day + 1)::TIMESTAMP)) - epoch_us(greatest(since, day::TIMESTAMP))
        AS held
    FROM (SELECT *, unnest([since::DATE, since::DATE + 1]) AS day FROM spans)
)
SELECT device_id, day, sum(if(severity = 0, held, 0))::BIGINT AS ok_us,
    sum(if(severity = 1, held, 0))::BIGINT AS warn_us,
    sum(if(severity = 2, held, 0))::BIGINT AS alert_us,
    (86400000000 - sum(held))::BIGINT AS unknown_us
FROM parts
WHERE held > 0
GROUP BY ALL
