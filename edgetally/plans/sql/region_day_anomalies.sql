WITH metrics AS (
    SELECT edge_region, dt,
        unnest(['request_count', 'cache_hit_ratio', 'error_rate']) AS metric,
        unnest([request_count, cache_hit_ratio, error_rate]) AS metric_value
    FROM region_days
    WHERE dt IS NOT NULL
)
SELECT *,
    quantile_disc(abs(metric_value - typical), 0.5) OVER (PARTITION BY edge_region, metric) AS spread,
    0.6745 * (metric_value - typical) / nullif(spread, 0) AS score,
    coalesce(abs(score) > 3.5, false) AS anomalous
FROM (SELECT *, quantile_disc(metric_value, 0.5) OVER (PARTITION BY edge_region, metric) AS typical FROM metrics)
