WITH offsets AS (
    SELECT *, epoch_us(msg_timestamp) AS sent, epoch_us(event_time) - sent AS off FROM accepted
),
points AS (
    SELECT device_id, half, sent, floor((off + half) / 60e6) AS band, max(off) AS off
    FROM (SELECT *, unnest([0, 30000000]) AS half FROM offsets)
    GROUP BY device_id, half, sent, band
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, half ORDER BY sent, band)
        - row_number() OVER (PARTITION BY device_id, half, band ORDER BY sent) AS run
    FROM points
),
runs AS (
    SELECT device_id, max(off) AS shift
    FROM numbered
    GROUP BY device_id, half, band, run
    HAVING count(*) >= 10 AND max(sent) - min(sent) >= 9 * 60e6 AND abs(shift) > 60e6
),
matched AS (
    SELECT *, (
        SELECT max(shift) FROM runs
        WHERE runs.device_id = offsets.device_id
            AND abs(floor(shift / 60e6) - floor(off / 60e6)) <= 1
    ) AS shift
    FROM offsets
    WHERE abs(off) > 60e6
)
SELECT msg_partition, msg_offset, device_id, event_time,
    CASE WHEN abs(off - shift) <= 60e6 THEN 'shifted'
        WHEN abs(off) > 365 * 86400e6 THEN 'reset' END AS fault,
    if(fault = 'reset', msg_timestamp, event_time - to_microseconds(shift)) AS corrected_time
FROM matched
WHERE fault IS NOT NULL
