WITH RECURSIVE links AS (FROM alert_overlaps WHERE 10 * shared_minutes >= either_minutes),
reachable(device_id, other) AS (
    SELECT DISTINCT device_id, device_id FROM alert_minutes
    UNION
    SELECT device_id, device_b FROM reachable JOIN links ON other = device_a
)
SELECT device_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE device_a = device_id) AS link_count
FROM reachable
GROUP BY device_id
