SELECT edge_region, dt, cache_hit_ratio, error_rate, latency_p95_ms,
    row_number() OVER (ORDER BY error_rate DESC, edge_region)::INTEGER AS report_rank
FROM region_days
WHERE dt = '2024-06-01'
