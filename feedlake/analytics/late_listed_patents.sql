WITH approvals AS (
    SELECT application_number, product_number, min(approval_date) AS approval_date FROM products GROUP BY ALL
),
listings AS (
    SELECT application_number, product_number, approval_date, max(patent_expiry_date) AS expiry,
        min(submission_date) - approval_date > 30 AS is_late
    FROM patents JOIN approvals USING (application_number, product_number)
    WHERE patent_number <> '' AND submission_date IS NOT NULL AND patent_expiry_date IS NOT NULL
    GROUP BY application_number, product_number, approval_date, patent_number
)
SELECT application_number, product_number, approval_date,
    count(*) FILTER (NOT is_late) AS timely_patents, count(*) FILTER (is_late) AS late_patents,
    max(expiry) FILTER (NOT is_late) AS timely_expiry, max(expiry) FILTER (is_late) AS late_expiry,
    if(late_expiry < timely_expiry, 0, late_expiry - timely_expiry)::INT AS days_added
FROM listings
GROUP BY application_number, product_number, approval_date
HAVING late_patents > 0
