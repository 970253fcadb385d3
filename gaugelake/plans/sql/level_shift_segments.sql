WITH RECURSIVE levels AS (
    SELECT device_id, device_type, (high_value - low_value) / 10 + 0.000001 AS tolerance, event_date,
        quantile_disc(value, 0.5) AS level
    FROM usable JOIN device_types USING (device_type)
    GROUP BY ALL
),
segments AS (
    SELECT device_id, device_type, tolerance, list(event_date ORDER BY event_date) AS days,
        list(level ORDER BY event_date) AS levels
    FROM levels
    GROUP BY ALL
    UNION ALL
    SELECT device_id, device_type, tolerance, unnest([days[:cut], days[cut + 1:]]),
        unnest([levels[:cut], levels[cut + 1:]])
    FROM (
        SELECT *, 2 + list_position([cost <= list_min(costs) * (1 + 1e-9) FOR cost IN costs], true) AS cut
        FROM (
            SELECT *, [
                n * list_var_pop(levels[:n]) + (len(levels) - n) * list_var_pop(levels[n + 1:])
                FOR n IN range(3, len(levels) - 2)
            ] AS costs
            FROM segments
        )
    )
    WHERE abs(list_avg(levels[:cut]) - list_avg(levels[cut + 1:])) > tolerance
)
-- Of the segments that start on one day, the shortest is the one that was not cut again.
SELECT device_id, device_type, days[1] AS first_day, days[-1] AS last_day, len(days) AS day_count,
    list_avg(levels) AS mean_level
FROM segments
QUALIFY day_count = min(day_count) OVER (PARTITION BY device_id, device_type, first_day)
