WITH points AS (
    SELECT device_id, device_type, event_time, avg(value) AS value
    FROM usable
    GROUP BY ALL
),
lines AS (
    SELECT *, lead(event_time) OVER in_order AS next_time, lead(value) OVER in_order AS next_value
    FROM points
    WINDOW in_order AS (PARTITION BY device_id, device_type ORDER BY event_time)
),
hours AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) + to_hours(unnest(range(1, 7))) AS grid_time
    FROM lines
    WHERE next_time <= event_time + INTERVAL 6 HOURS
)
SELECT device_id, device_type, grid_time,
    value + (next_value - value) * (epoch_us(grid_time) - epoch_us(event_time))
        / (epoch_us(next_time) - epoch_us(event_time)) AS value,
    true AS is_interpolated
FROM hours
WHERE grid_time < next_time
UNION ALL
SELECT *, false
FROM points
WHERE event_time = time_bucket(INTERVAL 1 HOUR, event_time)
