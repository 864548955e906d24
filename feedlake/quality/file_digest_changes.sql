SELECT file_id, md5(file_bytes) AS source_hash, octet_length(file_bytes) AS size_bytes,
    if(file_bytes IS NULL, NULL, lag(file_id) OVER series) AS previous_file_id,
    CASE
        WHEN file_bytes IS NULL THEN 'unreadable'
        WHEN lag(file_id) OVER series IS NULL THEN 'first'
        WHEN lag(file_bytes) OVER series = file_bytes THEN 'same'
        ELSE 'changed'
    END AS verdict
FROM landed_files
WINDOW series AS (
    PARTITION BY feed_id, lower(string_split(file_path, '/')[-1]), file_bytes IS NULL ORDER BY landed_at, file_id
)
