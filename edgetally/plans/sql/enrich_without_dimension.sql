SELECT *, NULL::VARCHAR AS region_tier, NULL::VARCHAR AS region_display_name FROM region_days
