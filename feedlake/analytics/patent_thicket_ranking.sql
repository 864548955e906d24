SELECT row_number() OVER (ORDER BY patent_count DESC, application_number)::INT AS position, *
FROM (
    SELECT application_number, count(DISTINCT patent_number) AS patent_count,
        count(DISTINCT patent_number) FILTER (is_drug_substance) AS substance_patents,
        count(DISTINCT nullif(patent_use_code, '')) AS use_code_count,
        min(patent_expiry_date) AS first_expiry, max(patent_expiry_date) AS last_expiry
    FROM patents
    WHERE NOT is_delisted AND patent_expiry_date >= DATE '2026-01-01'
        AND patent_number <> '' AND NOT ends_with(patent_number, '*PED')
    GROUP BY application_number
)
QUALIFY position <= 100
