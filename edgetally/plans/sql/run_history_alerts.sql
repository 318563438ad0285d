SELECT
    run_id, input_path, rows_read,
    quantile_disc(rows_read, 0.5) OVER recent AS baseline_rows,
    coalesce(2 * rows_read < baseline_rows, false) AS volume_alert,
    coalesce(global_error_rate > 2 * quantile_disc(global_error_rate, 0.5) OVER recent, false) AS error_alert,
    coalesce(global_latency_p95_ms > 2 * quantile_disc(global_latency_p95_ms, 0.5) OVER recent, false) AS latency_alert,
    20 * corrupt_rows > rows_read + corrupt_rows AS corrupt_alert
FROM runs
WINDOW recent AS (PARTITION BY input_path ORDER BY started, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
