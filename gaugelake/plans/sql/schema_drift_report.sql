WITH members AS (
    SELECT msg_timestamp, unnest(json_keys(object)) AS field_name,
        unnest(json_type(object, '$.*')) AS sql_type
    FROM parsed
    WHERE is_standard
),
typed AS (
    SELECT *, CASE
        WHEN sql_type = 'VARCHAR' THEN 'string'
        WHEN sql_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(sql_type)
    END AS json_type
    FROM members
)
SELECT field_name, json_type, count(*) AS message_count, min(msg_timestamp) AS first_sent,
    max(msg_timestamp) AS last_sent,
    (field_name = 'value' AND json_type = 'number') OR (json_type = 'string'
        AND field_name IN ('device_id', 'device_type', 'timestamp', 'unit', 'status')) AS in_contract
FROM typed
GROUP BY field_name, json_type
