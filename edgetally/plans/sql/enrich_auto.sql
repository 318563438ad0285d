SELECT *
FROM (
    SELECT edge_region, dt, $measures
    FROM (SELECT * EXCLUDE (delivered_at) FROM requests UNION ALL SELECT * EXCLUDE (delivered_at) FROM site_requests)
    GROUP BY edge_region, dt
)
LEFT JOIN (
    SELECT * FROM (SELECT * FROM edge_regions UNION ALL SELECT * FROM site_regions) $greatest_entry
) USING (edge_region)
