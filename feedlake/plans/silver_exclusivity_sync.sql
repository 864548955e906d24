WITH stored AS (
    SELECT application_number, product_number, exclusivity_code, max(exclusivity_end_date) AS old_end_date
    FROM earlier_exclusivity
    WHERE product_number IS NOT NULL AND release_date = (SELECT max(release_date) FROM past_exclusivity)
    GROUP BY ALL
),
listed AS (
    SELECT application_number, product_number, exclusivity_code, max(exclusivity_end_date) AS new_end_date
    FROM exclusivity
    WHERE product_number IS NOT NULL
    GROUP BY ALL
)
SELECT application_number, product_number, exclusivity_code,
    CASE
        WHEN stored.exclusivity_code IS NULL THEN 'insert'
        WHEN listed.exclusivity_code IS NULL THEN 'delete'
        WHEN old_end_date IS DISTINCT FROM new_end_date THEN 'update'
        ELSE 'keep'
    END AS action,
    old_end_date, new_end_date
FROM stored FULL JOIN listed USING (application_number, product_number, exclusivity_code)
