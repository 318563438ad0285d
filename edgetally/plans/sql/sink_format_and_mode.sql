SELECT * FROM region_days UNION ALL SELECT * FROM site_days
