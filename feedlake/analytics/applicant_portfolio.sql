SELECT *, rank() OVER (ORDER BY active_products DESC) AS size_rank
FROM (
    SELECT applicant, count(DISTINCT application_number) AS application_count,
        count(DISTINCT product) AS product_count, count(DISTINCT product) FILTER (is_active) AS active_products,
        min(approval_date) AS first_approval, max(approval_date) AS last_approval,
        count(DISTINCT nullif(patent_number, ''))
            FILTER (is_active AND NOT is_delisted AND patent_expiry_date >= DATE '2026-01-01') AS live_patents,
        count(DISTINCT product) FILTER (is_active AND exclusivity_end_date >= DATE '2026-01-01') AS exclusive_products
    FROM (
        SELECT gold.*, upper(gold.applicant_short) AS applicant, gold.marketing_status <> 'DISCN' AS is_active,
            [gold.application_number, gold.product_number] AS product
        FROM paired_lines
        WHERE release_date IS NULL AND gold.applicant_short <> ''
    )
    GROUP BY applicant
)
