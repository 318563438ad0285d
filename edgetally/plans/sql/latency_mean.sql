SELECT edge_region, dt, latency_avg_ms FROM region_days
