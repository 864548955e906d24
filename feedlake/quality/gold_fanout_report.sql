SELECT *, gold_rows / sum(gold_rows) OVER () AS gold_share
FROM (
    SELECT gold.application_number, gold.product_number, count(DISTINCT product_line_id) AS product_rows,
        count(DISTINCT patent_line_id) AS patent_rows, count(DISTINCT exclusivity_line_id) AS exclusivity_rows,
        count(*) AS gold_rows
    FROM paired_lines
    WHERE release_date IS NULL AND gold.marketing_status <> 'DISCN'
    GROUP BY ALL
)
