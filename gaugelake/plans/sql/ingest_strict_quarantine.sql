SELECT CASE
        WHEN errors = '' THEN 'stored'
        WHEN errors LIKE 'missing_fields%' OR errors LIKE 'extra_fields%' THEN 'key_set'
        ELSE regexp_extract(
            errors, '^(malformed_json|device_id|device_type|timestamp|value|unit|status)')
    END AS outcome,
    count(*) AS message_count
FROM strictly_judged
GROUP BY outcome
