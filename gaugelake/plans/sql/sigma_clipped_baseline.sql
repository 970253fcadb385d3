WITH RECURSIVE clipped AS (
    SELECT device_id, device_type, count(*) AS readings, 0 AS rounds, list(value) AS kept
    FROM usable
    GROUP BY device_id, device_type
    UNION ALL
    SELECT device_id, device_type, readings, rounds + 1,
        [value FOR value IN kept IF abs(value - mean) <= 3 * deviation] AS remaining
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM clipped)
    WHERE rounds < 10 AND list_min(kept) < list_max(kept) AND len(remaining) < len(kept)
)
SELECT device_id, device_type, len(kept) AS kept_count, readings - len(kept) AS dropped_count, rounds,
    list_avg(kept) AS baseline_mean, list_stddev_samp(kept) AS baseline_stddev
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY device_id, device_type)
