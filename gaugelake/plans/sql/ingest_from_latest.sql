WITH backlogs AS (
    SELECT msg_partition, max(msg_offset) AS last_offset
    FROM sensor_messages
    WHERE msg_timestamp < TIMESTAMPTZ '2026-03-26 00:00:00+00'
    GROUP BY msg_partition
)
SELECT * EXCLUDE (msg_partition, msg_offset, last_offset)
FROM routed LEFT JOIN backlogs USING (msg_partition)
WHERE last_offset IS NULL OR msg_offset > last_offset
