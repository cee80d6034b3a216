-- Each export file with the first file that held the same lines.
WITH files AS (
    SELECT file_name, count(*) AS line_count, min(received_at) AS received_at,
        list(raw_text ORDER BY raw_text) AS content
    FROM order_exports GROUP BY file_name
)
SELECT file_name, line_count, received_at,
    first(file_name) OVER (PARTITION BY content ORDER BY received_at, file_name) AS original_file,
    original_file <> file_name AS is_resend
FROM files
