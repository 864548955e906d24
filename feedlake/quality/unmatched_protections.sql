SELECT *,
    CASE
        WHEN product_number IS NULL THEN 'no_product_number'
        WHEN application_number NOT IN (SELECT application_number FROM products) THEN 'unknown_application'
        WHEN [application_number, product_number] NOT IN (SELECT [application_number, product_number] FROM products)
            THEN 'unknown_product'
        ELSE 'discontinued'
    END AS reason
FROM (
    SELECT 'patent' AS kind, line_id, application_number, product_number, patent_number AS protection FROM patents
    UNION ALL SELECT 'exclusivity', line_id, application_number, product_number, exclusivity_code FROM exclusivity
)
ANTI JOIN active_products USING (application_number, product_number)
