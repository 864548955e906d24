SELECT coalesce(year_label, 'all') AS approval_year, coalesce(type_label, 'all') AS appl_type,
    coalesce(status_label, 'all') AS marketing_status,
    count(DISTINCT product) AS product_count, count(DISTINCT application_number) AS application_count,
    count(DISTINCT product) FILTER (is_rld) AS reference_products
FROM (
    SELECT application_number, [application_number, product_number] AS product, is_rld,
        coalesce(strftime(approval_date, '%Y'), 'unknown') AS year_label,
        coalesce(nullif(upper(appl_type), ''), 'unknown') AS type_label,
        coalesce(nullif(upper(marketing_status), ''), 'unknown') AS status_label
    FROM products
)
GROUP BY CUBE (year_label, type_label, status_label)
HAVING product_count > 0
