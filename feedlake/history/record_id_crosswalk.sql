SELECT application_number, product_number, record_id, marketing_status,
    CASE WHEN is_current THEN 'current' WHEN successor IS NOT NULL THEN 'replaced' ELSE 'retired' END AS state,
    if(is_current, record_id, successor) AS current_record_id,
    last_past_release
FROM (
    SELECT application_number, product_number, record_id, marketing_status,
        bool_or(release_date IS NULL) AS is_current, max(release_date) AS last_past_release
    FROM product_lines
    GROUP BY ALL
)
LEFT JOIN (
    SELECT application_number, product_number, arg_max(record_id, line_id) AS successor FROM products GROUP BY ALL
) USING (application_number, product_number)
