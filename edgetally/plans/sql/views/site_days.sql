SELECT edge_region, dt, $measures FROM site_requests GROUP BY edge_region, dt
