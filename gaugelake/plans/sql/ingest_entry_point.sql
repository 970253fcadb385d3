SELECT 'iot_good_records' AS query_name,
    'event_date=' || event_date || '/device_type=' || device_type AS folder, count(*) AS row_count
FROM accepted
GROUP BY folder
UNION ALL
SELECT 'iot_dead_letter', '*', count(*)
FROM parsed
WHERE NOT is_accepted
