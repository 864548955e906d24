WITH stated AS (
    SELECT patent_number, patent_expiry_date, count(*) AS row_count, min(line_id) AS first_line_id
    FROM patents
    WHERE patent_number <> '' AND patent_expiry_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    first(patent_expiry_date) OVER commonest_first AS usual_expiry_date,
    first(row_count) OVER commonest_first AS usual_rows,
    (patent_expiry_date - usual_expiry_date)::INT AS days_off
FROM stated
WINDOW commonest_first AS (PARTITION BY patent_number ORDER BY row_count DESC, patent_expiry_date DESC)
QUALIFY days_off <> 0
