WITH repaired AS (
    SELECT device_id,
        translate(trim(device_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS device_type,
        coalesce(value, CASE WHEN regexp_full_match(object ->> 'value', '-?\d+(\.\d+)?')
            THEN (object ->> 'value')::DOUBLE END) AS value,
        unit,
        translate(trim(status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS status,
        CASE
            WHEN regexp_full_match(timestamp_text, '\d{10}')
                THEN make_timestamptz(timestamp_text::BIGINT * 1000000)
            WHEN regexp_full_match(timestamp_text, '\d{13}')
                THEN make_timestamptz(timestamp_text::BIGINT * 1000)
            ELSE event_time
        END AS event_time
    FROM parsed_letters
)
SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_date
FROM repaired SEMI JOIN own_units USING (device_type) SEMI JOIN severities USING (status)
WHERE device_id <> '' AND event_time IS NOT NULL AND value IS NOT NULL AND unit IS NOT NULL
