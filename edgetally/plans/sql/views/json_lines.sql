WITH documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN line ELSE 'null' END::JSON AS document
    FROM access_log_lines
    WHERE trim(line, ' ') <> ''
), judged AS (
    SELECT *, CASE
        WHEN json_type(document) = 'OBJECT'
            AND ((document ->> 'status') IS NULL OR json_type(document, 'status') LIKE '%BIGINT'
                AND TRY_CAST(document ->> 'status' AS INTEGER) IS NOT NULL)
            AND ((document ->> 'bytes') IS NULL OR json_type(document, 'bytes') LIKE '%BIGINT'
                AND TRY_CAST(document ->> 'bytes' AS BIGINT) IS NOT NULL)
            AND ((document ->> 'time_taken_ms') IS NULL OR json_type(document, 'time_taken_ms') LIKE '%BIGINT'
                AND TRY_CAST(document ->> 'time_taken_ms' AS INTEGER) IS NOT NULL)
        THEN document
    END AS sound
    FROM documents
)
SELECT
    file_id, line_no, dt,
    CASE WHEN sound IS NULL THEN 'corrupt' WHEN (sound ->> 'edge_region') IS NULL THEN 'no_region' ELSE 'kept' END
        AS outcome,
    sound ->> 'timestamp' AS "timestamp",
    sound ->> 'client_ip' AS client_ip,
    sound ->> 'method' AS method,
    sound ->> 'uri' AS uri,
    (sound ->> 'status')::INTEGER AS status,
    (sound ->> 'bytes')::BIGINT AS bytes,
    (sound ->> 'time_taken_ms')::INTEGER AS time_taken_ms,
    sound ->> 'cache_status' AS cache_status,
    sound ->> 'edge_region' AS edge_region,
    sound ->> 'request_id' AS request_id
FROM judged
