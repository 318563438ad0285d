SELECT
    run_id, output_path,
    lag(run_id) OVER earlier AS previous_run_id,
    (epoch_us(started) - epoch_us(lag(started) OVER earlier)) / 1e6 AS gap_seconds,
    gap_seconds > 25 * 3600 AS after_gap,
    max(finished) OVER earlier > started AS overlapping
FROM runs
WINDOW earlier AS (PARTITION BY output_path ORDER BY started, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY after_gap OR overlapping
