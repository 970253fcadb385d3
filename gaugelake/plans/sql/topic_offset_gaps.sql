SELECT msg_partition, lag(msg_offset) OVER in_order + 1 AS gap_start, msg_offset - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_count, lag(msg_timestamp) OVER in_order AS sent_before,
    msg_timestamp AS sent_after
FROM sensor_messages
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
