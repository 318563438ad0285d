count(*) AS request_count,
    sum(bytes)::BIGINT AS bytes_served,
    count(*) FILTER (is_cache_hit) AS cache_hit_count,
    count(*) FILTER (is_cache_hit) / count(*) AS cache_hit_ratio,
    count(*) FILTER (is_error) AS error_count,
    count(*) FILTER (is_error) / count(*) AS error_rate,
    quantile_disc(time_taken_ms, 0.5)::DOUBLE AS latency_p50_ms,
    quantile_disc(time_taken_ms, 0.95)::DOUBLE AS latency_p95_ms,
    quantile_disc(time_taken_ms, 0.99)::DOUBLE AS latency_p99_ms,
    avg(time_taken_ms) AS latency_avg_ms
