SELECT application_number, product_number, marketing_status, source_id, record_id,
    count(*) OVER (PARTITION BY record_id) AS identity_count, count(*) AS row_count
FROM products
GROUP BY application_number, product_number, marketing_status, source_id, record_id
QUALIFY identity_count > 1
