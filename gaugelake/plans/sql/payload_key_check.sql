SELECT msg_partition, msg_offset,
    coalesce(array_to_string(missing_keys, ','), '') AS missing_keys,
    coalesce(array_to_string(extra_keys, ','), '') AS extra_keys
FROM strictly_judged AS judged
WHERE is_standard AND (judged.missing_keys <> [] OR judged.extra_keys <> [])
