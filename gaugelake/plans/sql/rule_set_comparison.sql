SELECT (msg_timestamp AT TIME ZONE 'UTC')::DATE AS sent_date, count(*) AS message_count,
    count(*) FILTER (is_accepted) AS pass_ingest,
    count(*) FILTER (is_accepted AND is_iso AND unit = own_unit) AS pass_parsed,
    count(*) FILTER (errors = '') AS pass_strict
FROM strictly_judged
GROUP BY sent_date
