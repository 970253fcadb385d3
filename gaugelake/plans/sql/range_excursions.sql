SELECT device_id, device_type, event_date, count(*) AS reading_count,
    count(*) FILTER (isfinite(value) AND value < low_value) AS below_count,
    count(*) FILTER (isfinite(value) AND value > high_value) AS above_count,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
    count(*) FILTER (status = 'OK' AND value NOT BETWEEN low_value AND high_value)
        AS reported_ok_count,
    max(greatest(low_value - value, value - high_value))
        FILTER (isfinite(value) AND value NOT BETWEEN low_value AND high_value) AS worst_excess
FROM lake_readings JOIN device_types USING (device_type, unit)
GROUP BY device_id, device_type, event_date
HAVING below_count + above_count + non_finite_count > 0
