SELECT edge_region, dt, error_count, error_rate FROM region_days
