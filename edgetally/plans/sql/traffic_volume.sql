SELECT edge_region, dt, request_count, bytes_served FROM region_days
