WITH judged AS (
    SELECT 'raw_products' AS table_name, line_id, appl_no || product_no || mkt_type IS NULL AS is_dropped,
        ingredient || trade_name || applicant || strength IS NULL AS lacks_more
    FROM raw_products
    UNION ALL SELECT 'raw_patents', line_id, appl_no || patent_no IS NULL, product_no IS NULL FROM raw_patents
    UNION ALL
    SELECT 'raw_exclusivity', line_id, appl_no || exclusivity_code IS NULL, product_no IS NULL FROM raw_exclusivity
)
SELECT table_name, count(line_id) AS raw_rows, count(*) FILTER (is_dropped) AS dropped_rows,
    count(*) FILTER (NOT is_dropped AND lacks_more) AS invalid_rows,
    count(*) FILTER (NOT is_dropped AND NOT lacks_more) AS valid_rows,
    min(line_id) FILTER (NOT is_dropped AND lacks_more) AS first_invalid_line_id,
    NOT EXISTS (FROM judged WHERE NOT is_dropped AND lacks_more) AS load_allowed
FROM (VALUES ('raw_products'), ('raw_patents'), ('raw_exclusivity')) names (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
