WITH slots AS (
    SELECT edge_region, event_date, event_date + to_minutes(5 * unnest(range(288))) AS slot
    FROM (SELECT DISTINCT edge_region, event_date FROM timed_requests)
), rates AS (
    SELECT slots.*, coalesce(sum(bytes), 0) * 8 / 300 / 1e6 AS mbps
    FROM slots
    LEFT JOIN timed_requests AS r
        ON r.edge_region = slots.edge_region AND time_bucket(INTERVAL 5 MINUTE, event_ts) = slot
    GROUP BY ALL
)
SELECT
    edge_region, event_date,
    avg(mbps) AS mean_mbps,
    list_sort(list(mbps))[274] AS p95_mbps,
    max(mbps) AS peak_mbps,
    first(slot ORDER BY mbps DESC, slot) AS peak_slot
FROM rates
GROUP BY ALL
