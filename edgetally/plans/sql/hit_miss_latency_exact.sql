SELECT
    edge_region, is_cache_hit, n AS sample_count,
    sorted[(n + 1) // 2] AS latency_p50_ms,
    sorted[(95 * n + 99) // 100] AS latency_p95_ms,
    sorted[(99 * n + 99) // 100] AS latency_p99_ms,
    sorted[(999 * n + 999) // 1000] AS latency_p999_ms,
    sorted[n] AS latency_max_ms
FROM (
    SELECT edge_region, is_cache_hit, count(*) AS n, list_sort(list(time_taken_ms)) AS sorted
    FROM requests
    WHERE time_taken_ms IS NOT NULL
    GROUP BY ALL
)
