SELECT
    edge_region, dt, bucket_max_ms, count(*) AS request_count,
    sum(count(*)) OVER (PARTITION BY edge_region, dt ORDER BY bucket_max_ms)
        / sum(count(*)) OVER (PARTITION BY edge_region, dt) AS cumulative_share
FROM requests ASOF JOIN (SELECT 1::BIGINT << range AS bucket_max_ms FROM range(32)) ON time_taken_ms <= bucket_max_ms
GROUP BY edge_region, dt, bucket_max_ms
