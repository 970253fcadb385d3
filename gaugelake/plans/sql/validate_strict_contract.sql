SELECT msg_partition, msg_offset, errors, errors = '' AS is_valid
FROM strictly_judged
