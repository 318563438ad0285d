WITH routed AS (
    SELECT *, CASE
        WHEN regexp_full_match(client_ip, '((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2})')
            AND list_max(TRY_CAST(string_split(client_ip, '.') AS INTEGER[])) <= 255
        THEN regexp_replace(client_ip, '\d+\z', '0/24')
    END AS network
    FROM requests
)
SELECT
    network, edge_region, request_count, client_count,
    request_count / sum(request_count) OVER (PARTITION BY network) AS traffic_share,
    error_rate, latency_avg_ms, latency_p95_ms
FROM (SELECT network, edge_region, count(DISTINCT client_ip) AS client_count, $measures FROM routed GROUP BY ALL)
