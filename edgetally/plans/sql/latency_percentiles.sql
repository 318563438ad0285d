SELECT edge_region, dt, latency_p50_ms, latency_p95_ms, latency_p99_ms FROM region_days
