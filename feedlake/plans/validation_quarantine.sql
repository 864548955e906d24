WITH cells AS (
    SELECT 'raw_products' AS table_name, line_id, field, text, field IN ('appl_no', 'product_no', 'mkt_type') AS is_key
    FROM raw_products UNPIVOT INCLUDE NULLS (
        text FOR field IN (appl_no, product_no, mkt_type, ingredient, trade_name, applicant, strength)
    )
    UNION ALL
    SELECT 'raw_patents', line_id, field, text, field <> 'product_no'
    FROM raw_patents UNPIVOT INCLUDE NULLS (text FOR field IN (appl_no, patent_no, product_no))
    UNION ALL
    SELECT 'raw_exclusivity', line_id, field, text, field <> 'product_no'
    FROM raw_exclusivity UNPIVOT INCLUDE NULLS (text FOR field IN (appl_no, exclusivity_code, product_no))
)
SELECT table_name, line_id, if(bool_or(is_key), 'dropped', 'invalid') AS verdict,
    list(field ORDER BY field) AS missing_fields
FROM cells
WHERE text IS NULL
GROUP BY table_name, line_id
