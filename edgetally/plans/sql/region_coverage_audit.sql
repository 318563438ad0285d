WITH logged AS (SELECT edge_region, count(*) AS n FROM requests GROUP BY ALL),
listed AS (SELECT edge_region, count(*) AS n FROM edge_regions WHERE edge_region IS NOT NULL GROUP BY ALL)
SELECT
    edge_region,
    CASE WHEN listed.n IS NULL THEN 'unlisted' WHEN logged.n IS NULL THEN 'unused' ELSE 'matched' END AS coverage,
    coalesce(logged.n, 0) AS request_count,
    coalesce(listed.n, 0) AS entry_count,
    CASE WHEN listed.n IS NULL THEN (
        SELECT min(entry.edge_region)
        FROM edge_regions AS entry
        WHERE lower(trim(entry.edge_region, ' ')) = lower(trim(logged.edge_region, ' '))
    ) END AS likely_region
FROM logged FULL JOIN listed USING (edge_region)
