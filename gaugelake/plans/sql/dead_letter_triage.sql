SELECT rejected_date,
    concat_ws(',',
        CASE WHEN NOT has_id THEN 'device_id' END,
        CASE WHEN own_unit IS NULL THEN 'device_type' END,
        CASE WHEN event_time IS NULL THEN 'timestamp' END,
        CASE WHEN value IS NULL THEN 'value' END,
        CASE WHEN unit IS NULL THEN 'unit' END,
        CASE WHEN NOT has_status THEN 'status' END
    ) AS failed_fields,
    count(*) AS letter_count, count(DISTINCT device_id) FILTER (has_id) AS device_count,
    min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at
FROM parsed_letters
GROUP BY ALL
