SELECT msg_partition, msg_offset, timestamp_text, event_time,
    CASE
        WHEN coalesce(timestamp_text, '') = '' THEN 'missing'
        WHEN event_time IS NULL THEN 'unreadable'
        WHEN NOT is_iso THEN 'not_iso'
        WHEN regexp_matches(timestamp_text, ':.*[Z+-]') THEN 'iso_zoned'
        ELSE 'iso_unzoned'
    END AS verdict
FROM parsed
