WITH split AS (
    SELECT file_id, line_no, line, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM access_log_csv
), numbers AS (
    SELECT *,
        TRY_CAST(regexp_extract(fields[5], '^[+-]?\d+\z') AS INTEGER) AS status,
        TRY_CAST(regexp_extract(fields[6], '^[+-]?\d+\z') AS BIGINT) AS bytes,
        TRY_CAST(regexp_extract(fields[7], '^[+-]?\d+\z') AS INTEGER) AS time_taken_ms
    FROM split
)
SELECT
    file_id, line_no,
    CASE
        WHEN trim(line, ' ') = '' THEN NULL
        WHEN len(fields) <> 10 OR list_count(fields[5:7]) <> list_count([status, bytes, time_taken_ms]) THEN 'corrupt'
        WHEN fields[9] IS NULL THEN 'no_region'
        ELSE 'kept'
    END AS outcome,
    fields[1] AS "timestamp", fields[2] AS client_ip, fields[3] AS method, fields[4] AS uri,
    status, bytes, time_taken_ms,
    fields[8] AS cache_status, fields[9] AS edge_region, fields[10] AS request_id
FROM numbers
