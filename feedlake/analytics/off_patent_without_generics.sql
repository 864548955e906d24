SELECT ingredient, df_route, count(DISTINCT [application_number, product_number]) AS brand_products,
    min(approval_date) AS first_approval, max(protected_until) AS protection_ended
FROM market_products JOIN protection USING (application_number, product_number)
WHERE marketing_status <> 'DISCN' AND appl_type IN ('N', 'A')
GROUP BY ingredient, df_route
HAVING bool_and(appl_type = 'N') AND coalesce(protection_ended < DATE '2026-01-01', true)
