SELECT * REPLACE (nullif(edge_region, '') AS edge_region)
FROM (SELECT * FROM region_days LEFT JOIN region_entries USING (edge_region))
