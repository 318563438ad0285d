WITH derived AS (SELECT edge_region, $derived_attributes FROM (SELECT DISTINCT edge_region FROM site_requests))
SELECT
    edge_region,
    coalesce(stored.region_tier, derived.region_tier) AS region_tier,
    coalesce(stored.region_display_name, derived.region_display_name) AS region_display_name,
    CASE
        WHEN stored.edge_region IS NULL THEN 'inserted'
        WHEN derived.edge_region IS NULL THEN 'unchanged'
        WHEN stored.region_tier IS NULL OR stored.region_display_name IS NULL THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM site_entries AS stored FULL JOIN derived USING (edge_region)
