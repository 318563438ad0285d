SELECT
    CASE grouping(region_tier, edge_region, dt)
        WHEN 1 THEN 'region' WHEN 2 THEN 'tier_day' WHEN 3 THEN 'tier' WHEN 6 THEN 'day' ELSE 'all'
    END AS grain,
    region_tier, edge_region, dt,
    count(*) AS request_count,
    coalesce(sum(bytes), 0)::BIGINT AS bytes_served,
    count(*) FILTER (is_cache_hit) / greatest(count(*), 1) AS cache_hit_ratio,
    count(*) FILTER (is_error) / greatest(count(*), 1) AS error_rate,
    quantile_disc(time_taken_ms, 0.95)::DOUBLE AS latency_p95_ms
FROM requests LEFT JOIN region_entries USING (edge_region)
GROUP BY GROUPING SETS ((region_tier, edge_region), (region_tier, dt), (region_tier), (dt), ())
