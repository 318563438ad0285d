SELECT
    edge_region, hour_start, request_count, error_count,
    20 * error_count / request_count AS burn_1h,
    20 * sum(error_count) OVER six / sum(request_count) OVER six AS burn_6h,
    20 * sum(error_count) OVER full_day / sum(request_count) OVER full_day AS burn_24h,
    20 * error_count >= 6 * request_count AND 20 * sum(error_count) OVER six >= 3 * sum(request_count) OVER six AS alert
FROM region_hours
WINDOW six AS (PARTITION BY edge_region ORDER BY hour_start RANGE INTERVAL 5 HOUR PRECEDING),
    full_day AS (PARTITION BY edge_region ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
