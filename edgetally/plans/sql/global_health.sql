SELECT
    count(*) AS rows_read,
    (SELECT count(*) FROM json_lines WHERE outcome = 'corrupt') AS corrupt_rows,
    (20000 * count(*) FILTER (is_cache_hit) + count(*)) // greatest(2 * count(*), 1) / 10000 AS global_cache_hit_ratio,
    (20000 * count(*) FILTER (is_error) + count(*)) // greatest(2 * count(*), 1) / 10000 AS global_error_rate,
    coalesce(quantile_disc(time_taken_ms, 0.95), 0)::DOUBLE AS global_latency_p95_ms
FROM json_requests
