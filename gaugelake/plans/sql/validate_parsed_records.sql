SELECT msg_partition, msg_offset, device_id, device_type, timestamp_text, value, unit, status,
    concat_ws(',',
        CASE WHEN NOT has_id THEN 'device_id_required' END,
        CASE WHEN own_unit IS NULL THEN 'device_type_unknown' END,
        CASE WHEN coalesce(timestamp_text, '') = '' THEN 'timestamp_required'
            WHEN NOT is_iso THEN 'timestamp_not_iso' END,
        CASE WHEN value IS NULL THEN 'value_not_numeric' END,
        CASE WHEN coalesce(unit, '') = '' THEN 'unit_required'
            WHEN unit <> own_unit THEN 'unit_mismatch' END,
        CASE WHEN NOT has_status THEN 'status_unknown' END
    ) AS errors,
    errors = '' AS is_valid
FROM parsed
