WITH batches AS (
    SELECT query_id, run_id, batch_id, max(num_input_rows) AS batch_rows,
        max(duration_ms.trigger_execution) AS duration
    FROM progress_polls
    WHERE batch_id IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT query_id, run_id, min(polled_at) AS first_poll, max(polled_at) AS last_poll
    FROM progress_polls
    GROUP BY ALL
)
SELECT query_id, run_id, first_poll, last_poll, count(batch_id) AS batch_count,
    coalesce(sum(batch_rows), 0)::BIGINT AS input_rows,
    count(*) FILTER (duration > 30000) AS overrun_count,
    list(duration ORDER BY duration NULLS LAST)[(95 * count(duration) + 99) // 100]
        AS p95_duration_ms,
    max(duration) AS max_duration_ms
FROM runs LEFT JOIN batches USING (query_id, run_id)
GROUP BY ALL
