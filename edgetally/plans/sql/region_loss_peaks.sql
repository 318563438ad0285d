WITH visits AS (
    SELECT DISTINCT client_ip, edge_region FROM timed_distinct_requests
), pairs AS (
    SELECT
        lost.edge_region AS lost_region, backup.edge_region AS backup_region, count(*) AS shared_clients,
        sum(count(*)) OVER (PARTITION BY lost.edge_region) AS all_shared
    FROM visits AS lost
    JOIN visits AS backup ON lost.client_ip = backup.client_ip AND lost.edge_region <> backup.edge_region
    GROUP BY lost.edge_region, backup.edge_region
), hours AS (
    SELECT edge_region, hour_start, count(*) AS n FROM timed_distinct_requests GROUP BY ALL
), loads AS (
    SELECT
        pairs.*, hour_start,
        sum(if(edge_region = backup_region, n, 0)) AS own,
        sum(n * if(edge_region = backup_region, all_shared, shared_clients)) AS scaled
    FROM pairs JOIN hours ON edge_region IN (lost_region, backup_region)
    GROUP BY ALL
)
SELECT
    lost_region, backup_region, shared_clients,
    shared_clients / all_shared AS takeover_share,
    max(own)::BIGINT AS usual_peak,
    max(scaled) / all_shared AS loss_peak,
    first(hour_start ORDER BY scaled DESC, hour_start) AS peak_hour,
    loss_peak / usual_peak AS peak_growth
FROM loads
GROUP BY lost_region, backup_region, shared_clients, all_shared
