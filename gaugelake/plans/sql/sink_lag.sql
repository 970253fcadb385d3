WITH positions AS (
    SELECT query_name, msg_partition, max(end_offset) AS committed_offset
    FROM batch_offsets
    WHERE is_committed
    GROUP BY ALL
),
per_query AS (
    SELECT *, unnest((SELECT list(DISTINCT query_name) FROM batch_offsets)) AS query_name
    FROM sensor_messages
),
judged AS (
    SELECT *, coalesce(msg_offset >= committed_offset, true) AS is_pending
    FROM per_query LEFT JOIN positions USING (query_name, msg_partition)
)
SELECT query_name, msg_partition, committed_offset, count(*) FILTER (is_pending) AS pending_count,
    coalesce(sum(octet_length(msg_value)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
    min(msg_timestamp) FILTER (is_pending) AS oldest_pending
FROM judged
GROUP BY ALL
