SELECT regexp_replace(coalesce(raw_json, ''), '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS shape,
    count(*) AS letter_count, min(rejected_at) AS first_rejected_at,
    max(rejected_at) AS last_rejected_at, min(coalesce(raw_json, '')) AS example
FROM dead_letters
GROUP BY shape
HAVING count(*) >= 2
