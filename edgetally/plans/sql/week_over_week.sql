SELECT
    this.edge_region, this.dt, this.request_count, this.cache_hit_ratio, this.error_rate,
    earlier.request_count AS previous_requests,
    this.request_count / earlier.request_count AS request_ratio,
    this.cache_hit_ratio - earlier.cache_hit_ratio AS hit_ratio_change,
    this.error_rate - earlier.error_rate AS error_rate_change
FROM region_days AS this
LEFT JOIN region_days AS earlier ON earlier.edge_region = this.edge_region AND earlier.dt::DATE = this.dt::DATE - 7
WHERE this.dt IS NOT NULL
