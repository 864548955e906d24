SELECT * EXCLUDE (line_id, release_date, landed_at, df_route, appl_type, applicant_full_name),
    min(release_date) OVER (PARTITION BY record_id) AS first_release, release_date AS last_release
FROM earlier_products
WHERE ingredient || trade_name || applicant_short || strength IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY release_date DESC, line_id DESC) = 1
