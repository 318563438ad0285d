SELECT edge_region, hour_start, $measures FROM timed_requests GROUP BY edge_region, hour_start
