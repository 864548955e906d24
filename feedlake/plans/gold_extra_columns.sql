SELECT gold.*, df_route, appl_type, applicant_full_name, product_line_id, patent_line_id, exclusivity_line_id
FROM paired_lines
WHERE release_date IS NULL AND gold.marketing_status <> 'DISCN'
