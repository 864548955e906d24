WITH earlier AS (
    SELECT application_number, product_number,
        max(patent_expiry_date) FILTER (NOT is_delisted) AS old_patent_expiry,
        greatest(old_patent_expiry, max(exclusivity_end_date)) AS old_protected_until
    FROM earlier_products
    LEFT JOIN earlier_patents USING (release_date, application_number, product_number)
    LEFT JOIN earlier_exclusivity USING (release_date, application_number, product_number)
    WHERE release_date = (SELECT max(release_date) FROM past_products) AND marketing_status <> 'DISCN'
    GROUP BY application_number, product_number
)
SELECT application_number, product_number, old_protected_until, protected_until AS new_protected_until,
    if(old_protected_until IS NULL OR protected_until > old_protected_until, 'extended', 'shortened') AS change,
    CASE
        WHEN change = 'extended' AND protected_until = last_patent_expiry THEN 'patent'
        WHEN change = 'shortened' AND old_protected_until = old_patent_expiry THEN 'patent'
        ELSE 'exclusivity'
    END AS cause,
    (protected_until - old_protected_until)::INT AS days_moved
FROM earlier JOIN protection USING (application_number, product_number)
WHERE old_protected_until IS DISTINCT FROM protected_until
