SELECT ingredient, df_route, upper(strength) AS strength, code AS te_code,
    count(DISTINCT [application_number, product_number]) AS product_count,
    count(DISTINCT nullif(upper(applicant_short), '')) AS applicant_count,
    min(application_number) FILTER (is_rld) AS reference_application, min(approval_date) AS first_approval
FROM (
    SELECT *, unnest(regexp_split_to_array(upper(te_code), '[\t-\r\x85\pZ]*,[\t-\r\x85\pZ]*')) AS code
    FROM market_products
    WHERE marketing_status <> 'DISCN' AND strength <> ''
)
WHERE starts_with(code, 'A')
GROUP BY ALL
