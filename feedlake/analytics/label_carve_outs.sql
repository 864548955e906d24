WITH listed AS (
    SELECT application_number, product_number, regexp_replace(patent_number, '\*PED$', '') AS patent,
        patent_expiry_date AS last_day,
        bool_or(coalesce(patent_use_code, '') <> '') OVER same_patent
            AND NOT bool_or(is_drug_substance OR is_drug_product) OVER same_patent AS is_use_only
    FROM patents
    WHERE NOT is_delisted AND patent <> ''
    WINDOW same_patent AS (PARTITION BY application_number, product_number, patent)
    UNION ALL
    SELECT application_number, product_number, NULL, exclusivity_end_date, false FROM exclusivity
)
SELECT application_number, product_number,
    count(DISTINCT patent) FILTER (is_use_only) AS use_patents,
    max(last_day) FILTER (NOT is_use_only) AS blocked_until,
    max(last_day) FILTER (is_use_only) AS last_use_expiry,
    (last_use_expiry - coalesce(blocked_until, DATE '2025-12-31'))::INT AS days_gained
FROM listed SEMI JOIN active_products USING (application_number, product_number)
WHERE last_day >= DATE '2026-01-01'
GROUP BY application_number, product_number
HAVING days_gained > 0
