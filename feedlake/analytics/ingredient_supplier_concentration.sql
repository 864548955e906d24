WITH holdings AS (
    SELECT upper(ingredient) AS ingredient, upper(applicant_short) AS applicant, application_number, product_number,
        bool_or(marketing_status <> 'DISCN') AS is_active
    FROM products
    WHERE ingredient <> '' AND applicant_short <> ''
    GROUP BY ALL
),
holders AS (
    SELECT ingredient, applicant, count(*) FILTER (is_active) AS active, count(*) FILTER (NOT is_active) AS inactive,
        active / nullif(sum(active) OVER (PARTITION BY ingredient), 0) AS share
    FROM holdings
    GROUP BY ingredient, applicant
)
SELECT ingredient, sum(active)::BIGINT AS active_products, sum(inactive)::BIGINT AS discontinued_products,
    count(*) FILTER (active > 0) AS active_applicants, sum(share * share) AS concentration,
    first(applicant ORDER BY active DESC, applicant) FILTER (active > 0) AS top_applicant, max(share) AS top_share
FROM holders
GROUP BY ingredient
