SELECT * FROM region_entries
