-- The cleaned rows that the statements of all queries start from. The current release has a null release_date.
WITH
sent_products AS (FROM raw_products UNION ALL BY NAME FROM past_products),
sent_patents AS (FROM raw_patents UNION ALL BY NAME FROM past_patents),
sent_exclusivity AS (FROM raw_exclusivity UNION ALL BY NAME FROM past_exclusivity),
trimmed AS (
    SELECT kind, line_id, release_date, landed_at,
        regexp_replace(
            COLUMNS(* EXCLUDE (kind, line_id, release_date, landed_at)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        )
    FROM (
        SELECT 'products' AS kind, * FROM sent_products
        UNION ALL BY NAME SELECT 'patents' AS kind, * FROM sent_patents
        UNION ALL BY NAME SELECT 'exclusivity' AS kind, * FROM sent_exclusivity
    )
),
readable_dates AS (
    SELECT text, try_strptime(squeezed, '%b %d, %Y')::DATE AS day
    FROM (
        SELECT DISTINCT text, regexp_replace(text, '[\t-\r\x85\pZ]+', ' ', 'g') AS squeezed
        FROM (
            SELECT unnest([approval_date, patent_expire_date_text, submission_date, exclusivity_date]) AS text
            FROM trimmed
        )
    )
    WHERE regexp_full_match(squeezed, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') AND NOT ends_with(squeezed, '0000')
),
numbered AS (
    SELECT *,
        repeat('0', 6 - length(appl_no)) || appl_no AS application_number,
        repeat('0', 3 - length(product_no)) || product_no AS product_number
    FROM trimmed
    WHERE appl_no IS NOT NULL
),
product_lines AS (
    SELECT line_id, release_date, landed_at, ingredient, trade_name, applicant AS applicant_short, strength,
        application_number, product_number, te_code, day AS approval_date,
        coalesce(upper(rld) = 'YES', false) AS is_rld, mkt_type AS marketing_status, source_id,
        concat_ws(
            '-', digest[1:8], digest[9:12], '5' || digest[14:16],
            printf('%x', 8 + ('0x' || digest[17])::INT % 4) || digest[18:20], digest[21:32]
        ) AS record_id,
        df_route, appl_type, applicant_full_name
    FROM (
        SELECT *, application_number || product_number || mkt_type AS source_id,
            sha1(unhex('bc2ddd3e90a158f5bdab29da875f6286') || encode(source_id)) AS digest
        FROM numbered
        WHERE kind = 'products'
    )
    LEFT JOIN readable_dates ON text = approval_date
    WHERE source_id IS NOT NULL
),
patent_lines AS (
    SELECT line_id, release_date, landed_at, application_number, product_number, patent_no AS patent_number,
        expiry.day AS patent_expiry_date,
        coalesce(drug_substance_flag IN ('Y', 'y'), false) AS is_drug_substance,
        coalesce(drug_product_flag IN ('Y', 'y'), false) AS is_drug_product,
        patent_use_code,
        coalesce(delist_flag IN ('Y', 'y'), false) AS is_delisted,
        submission.day AS submission_date
    FROM numbered
    LEFT JOIN readable_dates expiry ON expiry.text = patent_expire_date_text
    LEFT JOIN readable_dates submission ON submission.text = numbered.submission_date
    WHERE patent_no IS NOT NULL
),
exclusivity_lines AS (
    SELECT line_id, release_date, landed_at, application_number, product_number, exclusivity_code,
        day AS exclusivity_end_date
    FROM numbered
    LEFT JOIN readable_dates ON text = exclusivity_date
    WHERE exclusivity_code IS NOT NULL
),
products AS (SELECT * EXCLUDE (release_date, landed_at) FROM product_lines WHERE release_date IS NULL),
patents AS (SELECT * EXCLUDE (release_date, landed_at) FROM patent_lines WHERE release_date IS NULL),
exclusivity AS (SELECT * EXCLUDE (release_date, landed_at) FROM exclusivity_lines WHERE release_date IS NULL),
active_products AS (FROM products WHERE marketing_status <> 'DISCN'),
-- Past lines, each once however often it was sent.
earlier_products AS (SELECT DISTINCT * FROM product_lines WHERE release_date IS NOT NULL),
earlier_patents AS (SELECT DISTINCT * FROM patent_lines WHERE release_date IS NOT NULL),
earlier_exclusivity AS (SELECT DISTINCT * FROM exclusivity_lines WHERE release_date IS NOT NULL),
-- The gold rows of every release, discontinued products included, each with the lines it is made from.
paired_lines AS (
    SELECT p.release_date, df_route, appl_type, applicant_full_name,
        p.line_id AS product_line_id, t.line_id AS patent_line_id, e.line_id AS exclusivity_line_id,
        struct_pack(
            ingredient, trade_name, applicant_short, strength,
            application_number := p.application_number, product_number := p.product_number,
            te_code, approval_date, is_rld, marketing_status, source_id, record_id,
            search_vector_text := trade_name || ' ' || ingredient,
            patent_number, patent_expiry_date, is_drug_substance, is_drug_product, patent_use_code, is_delisted,
            submission_date, exclusivity_code, exclusivity_end_date
        ) AS gold
    FROM (SELECT DISTINCT * FROM product_lines) p
    LEFT JOIN (SELECT DISTINCT * FROM patent_lines) t ON t.release_date IS NOT DISTINCT FROM p.release_date
        AND t.application_number = p.application_number AND t.product_number = p.product_number
    LEFT JOIN (SELECT DISTINCT * FROM exclusivity_lines) e ON e.release_date IS NOT DISTINCT FROM p.release_date
        AND e.application_number = p.application_number AND e.product_number = p.product_number
),
-- The last days of protection of each current product on sale.
protection AS (
    SELECT application_number, product_number,
        max(patent_expiry_date) FILTER (NOT is_delisted) AS last_patent_expiry,
        max(patent_expiry_date) FILTER (NOT is_delisted AND is_drug_substance) AS last_substance_expiry,
        max(exclusivity_end_date) AS last_exclusivity_end,
        greatest(last_patent_expiry, last_exclusivity_end) AS protected_until
    FROM active_products
    LEFT JOIN patents USING (application_number, product_number)
    LEFT JOIN exclusivity USING (application_number, product_number)
    GROUP BY application_number, product_number
),
market_products AS (
    SELECT * REPLACE (upper(ingredient) AS ingredient, upper(df_route) AS df_route, upper(appl_type) AS appl_type)
    FROM products
    WHERE ingredient <> '' AND df_route <> ''
),
search_terms AS (
    SELECT doc_text, unnest(regexp_extract_all(doc_text, '[\pL\p{Nd}]+')) AS term
    FROM (SELECT DISTINCT lower(trade_name || ' ' || ingredient) AS doc_text FROM active_products)
)
