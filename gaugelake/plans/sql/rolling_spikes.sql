SELECT device_id, device_type, event_time, value, count(*) OVER history AS history_count,
    avg(value) OVER history AS history_mean,
    (value - history_mean) / stddev_samp(value) OVER history AS z_score
FROM usable
WINDOW history AS (
    PARTITION BY device_id, device_type ORDER BY epoch_us(event_time)
    RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING
)
QUALIFY history_count >= 10 AND min(value) OVER history < max(value) OVER history
    AND abs(z_score) > 4
