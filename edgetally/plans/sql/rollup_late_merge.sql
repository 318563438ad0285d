SELECT edge_region, dt, $measures,
    CASE
        WHEN max(delivered_at) < TIMESTAMP '2024-06-03' THEN 'unchanged'
        WHEN min(delivered_at) >= TIMESTAMP '2024-06-03' THEN 'inserted'
        ELSE 'updated'
    END AS merge_action
FROM requests
GROUP BY edge_region, dt
