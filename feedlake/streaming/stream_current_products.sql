SELECT * EXCLUDE (line_id, release_date, landed_at, df_route, appl_type, applicant_full_name), release_date,
    count(DISTINCT release_date) OVER product::INT AS releases_seen
FROM earlier_products
WINDOW product AS (PARTITION BY application_number, product_number)
QUALIFY row_number() OVER (product ORDER BY release_date DESC, line_id DESC) = 1
