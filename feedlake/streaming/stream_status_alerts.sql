SELECT application_number, product_number, release_date, lag(release_date) OVER product AS previous_release,
    if(is_off_sale, 'discontinued', 'returned') AS alert, trade_name, applicant_short
FROM (
    SELECT *, marketing_status = 'DISCN' AS is_off_sale
    FROM earlier_products
    QUALIFY line_id = max(line_id) OVER (PARTITION BY application_number, product_number, release_date)
)
WINDOW product AS (PARTITION BY application_number, product_number ORDER BY release_date)
QUALIFY is_off_sale <> lag(is_off_sale) OVER product
