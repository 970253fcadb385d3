SELECT run_id, polled_at,
    '[' || query_name || '] ' || CASE
        WHEN batch_id IS NULL THEN coalesce(status_message, 'waiting for first batch')
        ELSE 'batch=' || batch_id || ' rows=' || coalesce(num_input_rows, 0)
            || ' input/s=' || coalesce(try_cast(input_rows_per_second::VARCHAR AS DECIMAL(38, 2)), 0)
            || ' duration_ms=' || coalesce(duration_ms.trigger_execution::VARCHAR, 'n/a')
    END AS line
FROM progress_polls
