WITH baselines AS (
    SELECT device_id, device_type, avg(value) AS baseline_mean, stddev_samp(value) AS deviation
    FROM usable
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(value) < max(value)
)
SELECT msg_partition, msg_offset, device_id, device_type, event_time, value, baseline_mean,
    (value - baseline_mean) / deviation AS z_score
FROM accepted JOIN baselines USING (device_id, device_type)
WHERE isfinite(value) AND unit = own_unit AND abs(z_score) > 3
