WITH was AS (
    FROM earlier_products
    WHERE release_date = (SELECT max(release_date) FROM past_products)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY application_number, product_number)
),
now AS (FROM products QUALIFY line_id = max(line_id) OVER (PARTITION BY application_number, product_number))
SELECT application_number, product_number,
    CASE WHEN was.line_id IS NULL THEN 'added' WHEN now.line_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter([
        if(was.applicant_short IS DISTINCT FROM now.applicant_short, 'applicant_short', NULL),
        if(was.approval_date IS DISTINCT FROM now.approval_date, 'approval_date', NULL),
        if(was.ingredient IS DISTINCT FROM now.ingredient, 'ingredient', NULL),
        if(was.is_rld IS DISTINCT FROM now.is_rld, 'is_rld', NULL),
        if(was.marketing_status IS DISTINCT FROM now.marketing_status, 'marketing_status', NULL),
        if(was.strength IS DISTINCT FROM now.strength, 'strength', NULL),
        if(was.te_code IS DISTINCT FROM now.te_code, 'te_code', NULL),
        if(was.trade_name IS DISTINCT FROM now.trade_name, 'trade_name', NULL)
    ], lambda name: name IS NOT NULL AND was.line_id IS NOT NULL AND now.line_id IS NOT NULL) AS changed_columns,
    was.marketing_status AS old_status, now.marketing_status AS new_status
FROM was FULL JOIN now USING (application_number, product_number)
WHERE change <> 'changed' OR changed_columns <> []
