WITH delays AS (
    SELECT (msg_timestamp AT TIME ZONE 'UTC')::DATE AS sent_date, device_type, event_date,
        epoch_us(msg_timestamp) - epoch_us(event_time) AS delay
    FROM accepted
)
SELECT sent_date, device_type, count(*) AS reading_count,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_delay_us,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_us,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_us,
    count(*) FILTER (event_date < sent_date) AS late_count,
    count(*) FILTER (event_date > sent_date) AS future_count,
    count(DISTINCT event_date) AS folder_count
FROM delays
GROUP BY sent_date, device_type
