SELECT * EXCLUDE (line_id, release_date, landed_at, patent_use_code),
    list_sort(list_distinct(
        list(nullif(patent_use_code, ''))
            OVER (PARTITION BY application_number, product_number, patent_number, release_date)
    )) AS use_codes,
    min(release_date) OVER listing AS first_release, release_date AS last_release,
    release_date = (SELECT max(release_date) FROM past_patents) AS is_listed
FROM earlier_patents
WHERE product_number IS NOT NULL
WINDOW listing AS (PARTITION BY application_number, product_number, patent_number)
QUALIFY row_number() OVER (listing ORDER BY release_date DESC, line_id DESC) = 1
