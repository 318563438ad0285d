SELECT * FROM region_days
