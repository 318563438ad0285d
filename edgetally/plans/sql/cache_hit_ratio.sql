SELECT edge_region, dt, cache_hit_count, cache_hit_ratio FROM region_days
