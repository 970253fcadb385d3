SELECT event_date, device_id, device_type, unit,
    CASE WHEN event_date < DATE '2026-03-09' THEN 'summary' ELSE 'raw' END AS tier,
    count(*) AS reading_count, min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value
FROM lake_readings
GROUP BY ALL
