SELECT edge_region, dt, cache_hit_ratio, error_rate, latency_p95_ms FROM region_days WHERE dt = '2024-06-01'
