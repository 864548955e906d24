WITH new_entities AS (
    SELECT application_number, product_number, max(exclusivity_end_date) AS exclusive_until
    FROM exclusivity SEMI JOIN active_products USING (application_number, product_number)
    WHERE regexp_matches(upper(exclusivity_code), '^NCE([^A-Z]|$)') AND exclusivity_end_date >= DATE '2026-01-01'
    GROUP BY ALL
),
in_force AS (
    SELECT *, regexp_replace(patent_number, '\*PED$', '') AS patent
    FROM patents
    WHERE NOT is_delisted AND patent_expiry_date >= DATE '2026-01-01' AND patent <> ''
)
SELECT application_number, product_number, exclusive_until,
    count(DISTINCT patent) AS live_patents,
    max(patent_expiry_date) AS last_patent_expiry,
    (exclusive_until + 1 - to_years((live_patents > 0)::INT))::DATE AS first_filing_date,
    first_filing_date <= DATE '2026-01-01' AS is_open
FROM new_entities LEFT JOIN in_force USING (application_number, product_number)
GROUP BY application_number, product_number, exclusive_until
