SELECT edge_region, dt, active_days, request_count, client_count,
    bytes_served, cache_hit_ratio, error_rate, latency_p95_ms
FROM (
    SELECT ends.edge_region, ends.dt,
        count(DISTINCT requests.dt)::INTEGER AS active_days, count(DISTINCT client_ip) AS client_count, $measures
    FROM (SELECT DISTINCT edge_region, dt FROM requests) AS ends
    JOIN requests ON requests.edge_region = ends.edge_region AND ends.dt::DATE - requests.dt::DATE BETWEEN 0 AND 6
    GROUP BY ends.edge_region, ends.dt
)
