WITH windows AS (
    SELECT is_accepted,
        time_bucket(INTERVAL 15 MINUTES, msg_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM parsed
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS message_count,
    count(*) FILTER (NOT is_accepted) AS rejected_count, rejected_count / message_count AS reject_rate
FROM windows
GROUP BY window_start
HAVING message_count >= 5 AND 5 * rejected_count > message_count
