SELECT ingredient, df_route, min(approval_date) FILTER (appl_type = 'N') AS brand_approval, first_generic_approval,
    (first_generic_approval - brand_approval)::INT AS lag_days, count(DISTINCT maker) AS generic_applicants,
    count(DISTINCT maker) FILTER (approval_date - first_generic_approval <= 365) AS first_year_applicants
FROM (
    SELECT *, if(appl_type = 'A', nullif(upper(applicant_short), ''), NULL) AS maker,
        min(approval_date) FILTER (appl_type = 'A') OVER (PARTITION BY ingredient, df_route) AS first_generic_approval
    FROM market_products
    WHERE approval_date IS NOT NULL
)
GROUP BY ingredient, df_route, first_generic_approval
HAVING brand_approval IS NOT NULL
