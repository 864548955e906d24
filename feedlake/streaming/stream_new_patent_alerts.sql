SELECT listings.*, trade_name, applicant_short
FROM (
    SELECT application_number, product_number, patent_number, min(release_date) AS first_release,
        make_timestamp(epoch_us(min(landed_at))) AS first_landed_at
    FROM earlier_patents
    WHERE patent_number <> ''
    GROUP BY ALL
) listings
JOIN (FROM active_products QUALIFY line_id = max(line_id) OVER (PARTITION BY application_number, product_number))
    USING (application_number, product_number)
WHERE first_release > DATE '2025-09-01'
