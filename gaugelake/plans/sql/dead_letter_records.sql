SELECT raw_json, msg_timestamp AS rejected_at, 'schema_validation_failed' AS reason,
    (msg_timestamp AT TIME ZONE 'UTC')::DATE AS rejected_date
FROM parsed
WHERE NOT is_accepted
