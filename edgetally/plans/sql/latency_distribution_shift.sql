WITH samples AS (
    SELECT edge_region, time_taken_ms, unnest([dt::DATE, dt::DATE + 1]) AS day, unnest([true, false]) AS is_own
    FROM requests
    WHERE time_taken_ms IS NOT NULL AND dt IS NOT NULL
), gaps AS (
    SELECT *,
        count(*) FILTER (is_own) OVER whole AS sample_count,
        count(*) FILTER (NOT is_own) OVER whole AS previous_count,
        abs(count(*) FILTER (is_own) OVER so_far * previous_count
            - count(*) FILTER (NOT is_own) OVER so_far * sample_count) AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY edge_region, day), so_far AS (PARTITION BY edge_region, day ORDER BY time_taken_ms)
)
SELECT
    edge_region, day::VARCHAR AS dt, sample_count, previous_count,
    max(gap) / (sample_count * previous_count) AS distance,
    first(time_taken_ms ORDER BY gap DESC, time_taken_ms) AS at_latency_ms
FROM gaps
WHERE sample_count > 0 AND previous_count > 0
GROUP BY edge_region, day, sample_count, previous_count
