SELECT device_id, count(*) AS message_count, count(*) FILTER (NOT is_accepted) AS rejected_count,
    rejected_count / message_count AS reject_rate,
    count(*) FILTER (is_accepted AND unit <> own_unit) AS wrong_unit_count,
    count(*) FILTER (is_accepted)
        - count(DISTINCT (device_type, event_time)) FILTER (is_accepted) AS repeat_count,
    quantile_disc(epoch_us(event_time) - epoch_us(msg_timestamp), 0.5)
        FILTER (is_accepted) AS clock_offset_us
FROM parsed
WHERE has_id
GROUP BY device_id
