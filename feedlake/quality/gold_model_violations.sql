SELECT record_id, column_name, count(*) AS gold_rows
FROM (SELECT gold.* FROM paired_lines WHERE release_date IS NULL AND gold.marketing_status <> 'DISCN')
UNPIVOT INCLUDE NULLS (text FOR column_name IN (ingredient, trade_name, applicant_short, strength, search_vector_text))
WHERE text IS NULL
GROUP BY ALL
