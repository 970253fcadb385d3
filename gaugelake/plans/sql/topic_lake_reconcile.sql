WITH copies AS (
    SELECT device_id, device_type, event_time, value, unit, status,
        count(msg_offset) AS in_topic, count(*) - count(msg_offset) AS in_lake
    FROM (FROM accepted UNION ALL BY NAME FROM lake_readings)
    GROUP BY ALL
)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, device_type,
    sum(least(in_topic, in_lake))::BIGINT AS matched_rows,
    sum(greatest(in_topic - in_lake, 0))::BIGINT AS topic_only_rows,
    sum(greatest(in_lake - in_topic, 0))::BIGINT AS lake_only_rows
FROM copies
GROUP BY ALL
