WITH daily AS (
    SELECT edge_region, dt, 'errors' AS objective, request_count AS eligible_count, error_count AS bad_count
    FROM region_days
    UNION ALL
    SELECT edge_region, dt, 'latency', count(time_taken_ms), count(*) FILTER (time_taken_ms > 1000)
    FROM requests
    GROUP BY edge_region, dt
)
SELECT *,
    (sum(eligible_count) OVER so_far)::BIGINT AS month_eligible,
    (sum(bad_count) OVER so_far)::BIGINT AS month_bad,
    20 * month_bad / greatest(month_eligible, 1) AS budget_used,
    20 * month_bad > month_eligible AS breached
FROM daily
WHERE dt IS NOT NULL
WINDOW so_far AS (PARTITION BY edge_region, objective, date_trunc('month', dt::DATE) ORDER BY dt)
