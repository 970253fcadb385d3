WITH positions AS (
    SELECT query_name, msg_partition, max(end_offset) AS first_offset
    FROM batch_offsets
    WHERE is_committed
    GROUP BY ALL
)
SELECT * EXCLUDE (msg_partition, msg_offset, first_offset)
FROM routed LEFT JOIN positions USING (query_name, msg_partition)
WHERE first_offset IS NULL OR msg_offset >= first_offset
