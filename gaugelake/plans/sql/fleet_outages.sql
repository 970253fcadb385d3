WITH days AS (
    SELECT event_time::DATE AS day, count(*) AS readings,
        day - lag(day) OVER (ORDER BY day) > 366 AS follows_pause
    FROM lake_readings
    GROUP BY day
),
period AS (
    SELECT min(day) AS first_day, max(day) AS last_day
    FROM (SELECT *, count(*) FILTER (follows_pause) OVER (ORDER BY day) AS island FROM days)
    GROUP BY island
    ORDER BY sum(readings) DESC, island
    LIMIT 1
),
times AS (
    SELECT DISTINCT device_id, event_time
    FROM lake_readings JOIN period ON event_time::DATE BETWEEN first_day AND last_day
),
intervals AS (
    SELECT device_id, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS since,
        event_time AS until, epoch_us(until) - epoch_us(since) AS length
    FROM times
),
gaps AS (
    FROM intervals
    QUALIFY length > greatest(600e6, 3 * quantile_disc(length, 0.5) OVER (PARTITION BY device_id))
),
minutes AS (
    SELECT date_trunc('minute', moment) AS minute,
        sum(sum(fell_silent)) OVER (ORDER BY minute)::BIGINT AS silent,
        sum(sum(joined)) OVER (ORDER BY minute) AS serving,
        lead(minute) OVER (ORDER BY minute) AS next_minute
    FROM (
        SELECT since AS moment, 1 AS fell_silent, 0 AS joined FROM gaps
        UNION ALL SELECT until, -1, 0 FROM gaps
        UNION ALL SELECT min(event_time), 0, 1 FROM times GROUP BY device_id
        UNION ALL SELECT max(event_time), 0, -1 FROM times GROUP BY device_id
    )
    GROUP BY minute
),
upper_half AS (
    SELECT silent, epoch_us(next_minute) - epoch_us(minute) AS length
    FROM minutes
    WHERE serving >= 10 AND 2 * silent < serving
    QUALIFY 2 * sum(length) OVER (ORDER BY silent) >= sum(length) OVER ()
),
judged AS (
    SELECT *, silent >= 10 AND silent > 2 * usual AS is_down
    FROM (SELECT *, (SELECT coalesce(min(silent), 0) FROM upper_half) AS usual FROM minutes)
)
SELECT min(minute) AS outage_start, max(next_minute) AS outage_end,
    max(silent) AS peak_silent_devices, max(usual) AS usual_silent_devices
FROM (SELECT *, count_if(NOT is_down) OVER (ORDER BY minute) AS outage FROM judged)
WHERE is_down
GROUP BY outage
