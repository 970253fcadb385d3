WITH instants AS (
    SELECT device_id, device_type, event_time, count(*) AS reading_count
    FROM usable
    GROUP BY ALL
)
SELECT instants.*,
    weighted_avg(value, 0.5 ^ ((epoch_us(instants.event_time) - epoch_us(usable.event_time)) / 216e8))
        AS smoothed_value
FROM instants JOIN usable USING (device_id, device_type)
WHERE usable.event_time <= instants.event_time
GROUP BY ALL
