WITH intervals AS (
    SELECT device_id, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_start,
        event_time AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
    FROM (SELECT DISTINCT device_id, event_time FROM lake_readings)
)
SELECT *, quantile_disc(gap_us, 0.5) OVER (PARTITION BY device_id) AS usual_us
FROM intervals
QUALIFY gap_us > 3 * usual_us AND gap_us > 600000000
