WITH runs AS (
    SELECT query_id, run_id, min(polled_at) AS restarted_at, max(polled_at) AS last_poll,
        min(batch_id) AS first_batch, max(batch_id) AS last_batch
    FROM progress_polls
    GROUP BY ALL
)
SELECT query_id, run_id, restarted_at,
    epoch_us(restarted_at) - epoch_us(lag(last_poll) OVER in_order) AS downtime_us,
    lag(last_batch IGNORE NULLS) OVER in_order AS previous_batch, first_batch,
    CASE
        WHEN first_batch IS NULL OR previous_batch IS NULL THEN 'unknown'
        WHEN first_batch > previous_batch THEN 'continued'
        WHEN first_batch = 0 AND previous_batch > 0 THEN 'reset'
        ELSE 'redone'
    END AS kind
FROM runs
WINDOW in_order AS (PARTITION BY query_id ORDER BY restarted_at, run_id)
QUALIFY row_number() OVER in_order > 1
