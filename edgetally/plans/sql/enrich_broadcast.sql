SELECT * FROM region_days LEFT JOIN region_entries USING (edge_region)
