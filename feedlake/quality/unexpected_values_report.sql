SELECT 'raw_' || kind AS table_name, column_name, raw_value, count(*) AS row_count, min(line_id) AS first_line_id
FROM (FROM trimmed WHERE release_date IS NULL) UNPIVOT (
    raw_value FOR column_name IN (
        approval_date, patent_expire_date_text, submission_date, exclusivity_date, rld,
        drug_substance_flag, drug_product_flag, delist_flag, mkt_type, appl_no, product_no
    )
)
LEFT JOIN readable_dates ON text = raw_value
WHERE raw_value <> '' AND CASE
    WHEN contains(column_name, '_date') THEN day IS NULL AND NOT contains(raw_value, 'Approved prior to')
    WHEN column_name = 'rld' THEN upper(raw_value) NOT IN ('YES', 'NO')
    WHEN ends_with(column_name, '_flag') THEN upper(raw_value) NOT IN ('Y', 'N')
    WHEN column_name = 'mkt_type' THEN raw_value NOT IN ('RX', 'OTC', 'DISCN')
    ELSE regexp_matches(raw_value, '[^0-9]')
END
GROUP BY ALL
