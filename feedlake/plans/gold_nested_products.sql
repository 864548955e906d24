WITH patent_lists AS (
    SELECT application_number, product_number,
        list(struct_pack(patent_number, patent_expiry_date) ORDER BY patent_number) AS entries
    FROM (
        SELECT application_number, product_number, patent_number, max(patent_expiry_date) AS patent_expiry_date
        FROM patents GROUP BY ALL
    )
    GROUP BY ALL
),
exclusivity_lists AS (
    SELECT application_number, product_number,
        list(struct_pack(exclusivity_code, exclusivity_end_date) ORDER BY exclusivity_code) AS entries
    FROM (
        SELECT application_number, product_number, exclusivity_code, max(exclusivity_end_date) AS exclusivity_end_date
        FROM exclusivity GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT application_number, product_number, trade_name, ingredient, marketing_status,
    trade_name || ' ' || ingredient AS search_vector_text,
    coalesce(patent_lists.entries, []) AS patents, coalesce(exclusivity_lists.entries, []) AS exclusivities
FROM (FROM active_products QUALIFY line_id = max(line_id) OVER (PARTITION BY application_number, product_number))
LEFT JOIN patent_lists USING (application_number, product_number)
LEFT JOIN exclusivity_lists USING (application_number, product_number)
