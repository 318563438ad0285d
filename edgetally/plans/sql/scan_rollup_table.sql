SELECT * REPLACE (nullif(edge_region, '') AS edge_region) FROM region_days
