SELECT edge_region, dt, $measures FROM requests GROUP BY edge_region, dt
