WITH daily AS (
    SELECT dt::DATE AS day, edge_region, cache_hit_ratio AS ratio,
        request_count / sum(request_count) OVER (PARTITION BY dt) AS share
    FROM region_days
    WHERE dt IS NOT NULL
), sides AS (
    SELECT day::VARCHAR AS dt, edge_region,
        coalesce(earlier.share, 0) AS previous_share, coalesce(this.share, 0) AS traffic_share,
        coalesce(earlier.ratio, this.ratio) AS previous_ratio, coalesce(this.ratio, earlier.ratio) AS cache_hit_ratio
    FROM daily AS this FULL JOIN (SELECT * REPLACE (day + 1 AS day) FROM daily) AS earlier USING (day, edge_region)
    WHERE day IN (SELECT day FROM daily INTERSECT SELECT day + 1 FROM daily)
)
SELECT *,
    (traffic_share - previous_share) * (previous_ratio + cache_hit_ratio) / 2 AS mix_effect,
    (cache_hit_ratio - previous_ratio) * (previous_share + traffic_share) / 2 AS rate_effect
FROM sides
