WITH kept AS (
    SELECT edge_region, coalesce(dt, strftime($event_ts, '%Y-%m-%d')) AS day, count(*) AS n, sum(bytes) AS bytes
    FROM first_copies
    GROUP BY ALL
)
SELECT
    total.edge_region, dt, request_count,
    coalesce(kept.n, 0) AS unique_requests,
    bytes_served,
    coalesce(kept.bytes, 0)::BIGINT AS unique_bytes,
    (request_count - unique_requests) / request_count AS duplicate_share
FROM region_days AS total
LEFT JOIN kept ON kept.edge_region = total.edge_region AND kept.day IS NOT DISTINCT FROM total.dt
