SELECT * FROM edge_regions $greatest_entry
