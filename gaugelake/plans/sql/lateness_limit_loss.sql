WITH fronts AS (
    SELECT msg_partition, event_time,
        max(event_time) FILTER (event_time <= msg_timestamp) OVER (
            PARTITION BY msg_partition ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS front
    FROM accepted
)
SELECT msg_partition, limit_seconds, count(*) AS reading_count,
    count(*) FILTER (event_time < front - to_seconds(limit_seconds)) AS lost_count
FROM (SELECT *, unnest([30, 600, 3600, 86400]) AS limit_seconds FROM fronts)
GROUP BY ALL
