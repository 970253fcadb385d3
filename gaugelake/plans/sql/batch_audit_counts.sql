SELECT query_name, batch_id, bool_and(is_committed) AS is_committed, count(msg_offset) AS input_rows,
    count(*) FILTER (is_accepted) AS accepted_rows,
    count(*) FILTER (NOT is_accepted) AS rejected_rows,
    count(DISTINCT (event_date, device_type)) FILTER (is_accepted) AS folder_count
FROM batch_offsets AS batches
LEFT JOIN parsed ON parsed.msg_partition = batches.msg_partition
    AND msg_offset >= start_offset AND msg_offset < end_offset
GROUP BY query_name, batch_id
