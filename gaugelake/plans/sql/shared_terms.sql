-- Terms that the other queries build on, in DuckDB's dialect. DuckDB reads standard JSON plus bare
-- NaN and infinities, so single quotes, repeated keys and text after an object are left to the
-- tests that state their expected rows by hand.
WITH own_units(device_type, unit) AS (
    VALUES ('temperature', '°C'), ('humidity', '%'), ('vibration', 'g'), ('co2', 'ppm'),
        ('sound', 'dB')
),
severities(status, severity) AS (VALUES ('OK', 0), ('WARN', 1), ('ALERT', 2)),
-- Invalid bytes are split into characters, whole or cut short, and the latter become U+FFFD.
message_texts AS (
    SELECT *, CASE WHEN msg_value IS NOT NULL THEN coalesce(try(decode(msg_value)), array_to_string([
        coalesce(try(decode(unhex(sequence))), chr(65533))
        FOR sequence IN regexp_extract_all(
            CASE WHEN try(decode(msg_value)) IS NULL THEN hex(msg_value) END,
            '(C[2-9A-F]|D.)([89AB].)?|(E0[AB].|ED[89].|E[1-9ABCEF][89AB].)([89AB].)?'
            || '|(F0[9AB].|F48.|F[1-3][89AB].)([89AB].){0,2}|..')
    ], '')) END AS raw_json
    FROM sensor_messages
),
payload_objects AS (
    SELECT *, CASE WHEN try(json_type(raw_json)) = 'OBJECT' THEN raw_json END AS object
    FROM (FROM message_texts UNION ALL BY NAME FROM dead_letters)
),
payload_fields AS (
    SELECT *,
        object ->> 'device_id' AS device_id,
        object ->> 'device_type' AS device_type,
        object ->> 'timestamp' AS timestamp_text,
        CASE WHEN json_type(object, 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                OR (object ->> 'value') IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(object ->> 'value' AS DOUBLE) END AS value,
        object ->> 'unit' AS unit,
        object ->> 'status' AS status,
        trim(timestamp_text, e' \t\r\n') AS trimmed_time,
        CASE
            WHEN regexp_full_match(trimmed_time, '\d{4}') THEN trimmed_time || '-1-1'
            WHEN regexp_full_match(trimmed_time, '\d{4}-\d\d?') THEN trimmed_time || '-1'
            WHEN regexp_full_match(trimmed_time,
                '\d{4}-\d\d?-\d\d?([T ]([01]?\d|2[0-3]):\d\d?:\d\d?(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
                THEN trimmed_time
        END AS full_time,
        try_cast(full_time AS TIMESTAMPTZ) AS event_time,
        coalesce(NOT regexp_matches(
            regexp_replace(object, '"(\\.|[^"\\])*"', '', 'g'), 'NaN|Infinity'), false) AS is_standard
    FROM payload_objects
),
payloads AS (
    SELECT *,
        (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
        coalesce(device_id <> '', false) AS has_id,
        coalesce(status IN ('OK', 'WARN', 'ALERT'), false) AS has_status,
        event_time IS NOT NULL AND regexp_full_match(timestamp_text,
            '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?)?') AS is_iso,
        has_id AND own_unit IS NOT NULL AND event_time IS NOT NULL AND value IS NOT NULL
            AND unit IS NOT NULL AND has_status AS is_accepted
    FROM payload_fields LEFT JOIN own_units AS own(device_type, own_unit) USING (device_type)
),
parsed AS (FROM payloads WHERE msg_offset IS NOT NULL),
parsed_letters AS (FROM payloads WHERE msg_offset IS NULL),
accepted AS (FROM parsed WHERE is_accepted),
strictly_judged AS (
    SELECT *,
        list_sort([key FOR key IN six IF key NOT IN json_keys(object)]) AS missing_keys,
        list_sort([key FOR key IN json_keys(object) IF key NOT IN six]) AS extra_keys,
        CASE WHEN NOT is_standard THEN 'malformed_json' ELSE concat_ws(',',
            CASE WHEN missing_keys <> [] THEN 'missing_fields' END,
            CASE WHEN extra_keys <> [] THEN 'extra_fields' END,
            CASE WHEN NOT has_id OR json_type(object, 'device_id') <> 'VARCHAR'
                THEN 'device_id_required' END,
            CASE WHEN own_unit IS NULL THEN 'device_type_unknown' END,
            CASE WHEN json_type(object, 'timestamp') IS DISTINCT FROM 'VARCHAR'
                THEN 'timestamp_required' WHEN NOT is_iso THEN 'timestamp_not_iso' END,
            CASE WHEN value IS NULL OR json_type(object, 'value') = 'VARCHAR'
                THEN 'value_not_numeric' END,
            CASE WHEN own_unit IS NOT NULL AND unit IS DISTINCT FROM own_unit
                THEN 'unit_mismatch' END,
            CASE WHEN NOT has_status THEN 'status_unknown' END
        ) END AS errors
    FROM (
        SELECT *, ['device_id', 'device_type', 'timestamp', 'value', 'unit', 'status'] AS six
        FROM parsed
    )
),
routed AS (
    SELECT msg_partition, msg_offset, 'iot_good_records' AS query_name, device_id, device_type,
        value, unit, status, event_time, event_date, NULL::VARCHAR AS raw_json
    FROM accepted
    UNION ALL BY NAME
    SELECT msg_partition, msg_offset, 'iot_dead_letter' AS query_name, raw_json
    FROM parsed
    WHERE NOT is_accepted
),
usable AS (FROM lake_readings SEMI JOIN own_units USING (device_type, unit) WHERE isfinite(value)),
alert_minutes AS (
    SELECT *, count(*) OVER (PARTITION BY device_id) AS minutes
    FROM (
        SELECT DISTINCT device_id, date_trunc('minute', event_time) AS minute
        FROM lake_readings
        WHERE status = 'ALERT'
    )
),
alert_overlaps AS (
    SELECT a.device_id AS device_a, b.device_id AS device_b, count(*) AS shared_minutes,
        any_value(a.minutes + b.minutes) - count(*) AS either_minutes
    FROM alert_minutes AS a
    JOIN alert_minutes AS b ON a.minute = b.minute AND a.device_id <> b.device_id
    GROUP BY a.device_id, b.device_id
    HAVING count(*) >= 3
)
