WITH named AS (
    SELECT file_id, delivery_id, string_split(file_path, '/')[-1] AS source_file, lower(source_file) AS name
    FROM landed_files
),
judged AS (
    SELECT *,
        file_id = max(file_id) OVER (PARTITION BY delivery_id, name) AS is_last,
        bool_or(name = 'products.txt') OVER delivery AS has_combined,
        NOT bool_or(name IN ('products.txt', 'rx.txt', 'otc.txt', 'disc.txt')) OVER delivery AS is_refused
    FROM named
    WINDOW delivery AS (PARTITION BY delivery_id)
)
SELECT file_id, delivery_id, source_file,
    CASE
        WHEN is_refused OR NOT is_last THEN NULL
        WHEN name = 'products.txt' OR (name IN ('rx.txt', 'otc.txt', 'disc.txt') AND NOT has_combined) THEN 'products'
        WHEN name = 'patent.txt' THEN 'patent'
        WHEN name = 'exclusivity.txt' THEN 'exclusivity'
    END AS role,
    if(role = 'products', CASE name WHEN 'otc.txt' THEN 'OTC' WHEN 'disc.txt' THEN 'DISCN' ELSE 'RX' END, NULL)
        AS status_hint,
    is_refused
FROM judged
