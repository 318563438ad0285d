SELECT
    a.edge_region AS region_a, b.edge_region AS region_b, count(*) AS shared_hours,
    CASE WHEN count(DISTINCT a.error_rate) > 1 AND count(DISTINCT b.error_rate) > 1
        THEN round(corr(a.error_rate, b.error_rate), 6)
    END AS correlation
FROM region_hours AS a JOIN region_hours AS b ON a.hour_start = b.hour_start AND a.edge_region < b.edge_region
GROUP BY ALL
HAVING count(*) >= 3
