SELECT device_id, device_type, count(*) AS reading_count, avg(value) AS mean_value,
    regr_slope(value, (epoch_us(event_time) - epoch_us(TIMESTAMP '2026-01-01')) / 86400000000)
        AS slope_per_day
FROM usable
WHERE year(event_time AT TIME ZONE 'UTC') = 2026
GROUP BY device_id, device_type
HAVING max(event_time) >= min(event_time) + INTERVAL 24 HOURS
