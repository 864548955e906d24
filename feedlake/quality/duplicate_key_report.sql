SELECT kind, application_number, product_number, key_value, count(*) AS row_count,
    count(DISTINCT version) AS version_count
FROM (
    SELECT 'product' AS kind, application_number, product_number, marketing_status AS key_value,
        [ingredient, trade_name, applicant_short, strength, te_code, approval_date::TEXT, is_rld::TEXT] AS version
    FROM products
    UNION ALL
    SELECT 'patent', application_number, product_number, patent_number,
        [patent_expiry_date::TEXT, is_drug_substance::TEXT, is_drug_product::TEXT, patent_use_code,
            is_delisted::TEXT, submission_date::TEXT]
    FROM patents
    UNION ALL
    SELECT 'exclusivity', application_number, product_number, exclusivity_code, [exclusivity_end_date::TEXT]
    FROM exclusivity
)
WHERE product_number IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
