WHERE edge_region IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY edge_region ORDER BY region_tier DESC NULLS LAST, region_display_name DESC NULLS LAST
) = 1
