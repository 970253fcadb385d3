WITH sides AS (
    SELECT device_type, value, true AS in_lake FROM usable
    UNION ALL
    SELECT device_type, value, false FROM accepted WHERE isfinite(value) AND unit = own_unit
),
shares AS (
    SELECT *,
        count(*) FILTER (in_lake) OVER so_far / count(*) FILTER (in_lake) OVER whole
        - count(*) FILTER (NOT in_lake) OVER so_far / count(*) FILTER (NOT in_lake) OVER whole AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY device_type), so_far AS (PARTITION BY device_type ORDER BY value)
)
SELECT device_type, count(*) FILTER (in_lake) AS lake_count,
    count(*) FILTER (NOT in_lake) AS topic_count, avg(value) FILTER (in_lake) AS lake_mean,
    avg(value) FILTER (NOT in_lake) AS topic_mean, max(abs(gap)) AS max_cdf_gap
FROM shares
GROUP BY device_type
HAVING lake_count > 0 AND topic_count > 0
