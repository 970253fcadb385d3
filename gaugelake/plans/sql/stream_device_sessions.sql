WITH compared AS (
    SELECT device_id, msg_timestamp, status,
        msg_timestamp > lag(msg_timestamp) OVER (PARTITION BY device_id ORDER BY msg_timestamp)
            + INTERVAL 6 HOURS AS opens
    FROM accepted
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY msg_timestamp) AS session
    FROM compared
)
SELECT device_id, min(msg_timestamp) AS session_start, max(msg_timestamp) AS last_sent,
    count(*) AS message_count, count(*) FILTER (status = 'ALERT') AS alert_count
FROM numbered
GROUP BY device_id, session
