WITH bad_hours AS (
    SELECT edge_region, hour_start,
        hour_start - to_hours(row_number() OVER (PARTITION BY edge_region ORDER BY hour_start)) AS streak
    FROM region_hours
    WHERE request_count >= 5 AND 4 * error_count >= request_count
), affected AS (
    SELECT *, count(*) OVER (PARTITION BY edge_region, streak, status) AS same_status
    FROM timed_requests JOIN bad_hours USING (edge_region, hour_start)
)
SELECT
    edge_region,
    min(hour_start) AS incident_start,
    max(hour_start) + INTERVAL 1 HOUR AS incident_end,
    count(*) AS request_count,
    count(*) FILTER (is_error) AS error_count,
    count(DISTINCT client_ip) FILTER (is_error) AS affected_clients,
    first(status ORDER BY same_status DESC, status) FILTER (is_error) AS top_status
FROM affected
GROUP BY edge_region, streak
