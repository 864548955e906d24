WITH components AS (
    SELECT line_id, [application_number, product_number] AS product, approval_date, component,
        count(DISTINCT product) OVER (PARTITION BY component) AS total
    FROM (
        SELECT *, unnest(regexp_split_to_array(upper(ingredient), '[\t-\r\x85\pZ]*;[\t-\r\x85\pZ]*')) AS component
        FROM products
    )
    WHERE component <> ''
)
SELECT a.component AS component_a, b.component AS component_b, count(DISTINCT a.product) AS product_count,
    min(a.approval_date) AS first_approval, product_count / a.total AS share_of_a, product_count / b.total AS share_of_b
FROM components a JOIN components b ON a.line_id = b.line_id AND a.component < b.component
GROUP BY a.component, b.component, a.total, b.total
