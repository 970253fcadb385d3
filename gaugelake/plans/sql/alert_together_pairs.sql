SELECT *, shared_minutes / either_minutes AS similarity
FROM alert_overlaps
WHERE device_a < device_b AND 10 * shared_minutes >= 3 * either_minutes
