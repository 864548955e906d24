SELECT family, end_year, count(DISTINCT [application_number, product_number]) AS product_count,
    count(DISTINCT application_number) AS application_count,
    count(DISTINCT [application_number, product_number]) FILTER (outlasts) AS outlasting_products
FROM (
    SELECT *, regexp_extract(upper(exclusivity_code), '^[A-Z]+') AS family, year(exclusivity_end_date)::INT AS end_year,
        NOT EXISTS (
            FROM patents
            WHERE patents.application_number = held.application_number AND patents.product_number = held.product_number
                AND NOT is_delisted AND patent_expiry_date >= exclusivity_end_date
        ) AS outlasts
    FROM exclusivity held
)
WHERE product_number IS NOT NULL AND end_year IS NOT NULL AND family <> ''
GROUP BY family, end_year
