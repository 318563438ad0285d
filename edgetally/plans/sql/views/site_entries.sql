SELECT * FROM site_regions $greatest_entry
