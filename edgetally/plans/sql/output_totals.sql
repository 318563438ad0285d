SELECT count(*) AS rows_written, count(DISTINCT edge_region) AS distinct_regions FROM requests
