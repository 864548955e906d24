WITH generics AS (
    SELECT ingredient, df_route, application_number, min(approval_date) AS approval_date
    FROM market_products
    WHERE appl_type = 'A' AND approval_date IS NOT NULL
    GROUP BY ALL
),
brand_patents AS (
    SELECT ingredient, df_route, patent_number, submission_date, patent_expiry_date
    FROM market_products JOIN patents USING (application_number, product_number)
    WHERE appl_type = 'N' AND patent_number <> ''
)
SELECT generics.*, count(DISTINCT patent_number) AS patents_in_force, max(patent_expiry_date) AS last_expiry
FROM generics
LEFT JOIN brand_patents ON brand_patents.ingredient = generics.ingredient AND brand_patents.df_route = generics.df_route
    AND approval_date BETWEEN submission_date AND patent_expiry_date
GROUP BY ALL
