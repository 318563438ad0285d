SELECT *, variant_count > 1 AS conflicting
FROM site_entries
JOIN (
    SELECT edge_region, count(*) AS entry_count, count(DISTINCT [region_tier, region_display_name]) AS variant_count
    FROM site_regions
    GROUP BY edge_region
) USING (edge_region)
