WITH weekly AS (
    SELECT
        input_path,
        date_trunc('week', started)::DATE AS week_start,
        count(*) AS run_count,
        sum(rows_read)::BIGINT AS rows_read,
        CASE WHEN sum(duration_seconds) > 0 THEN sum(rows_read) / sum(duration_seconds) END AS rows_per_second,
        first(run_id ORDER BY duration_seconds DESC, run_id) AS slowest_run_id
    FROM runs
    GROUP BY ALL
)
SELECT this.*, this.rows_per_second / nullif(earlier.rows_per_second, 0) AS throughput_ratio
FROM weekly AS this
LEFT JOIN weekly AS earlier ON earlier.input_path = this.input_path AND earlier.week_start = this.week_start - 7
