WITH names AS (
    SELECT regexp_extract(upper(trade_name), '^[^\t-\r\x85\pZ]*') AS name, list(upper(ingredient)) AS ingredients,
        count(DISTINCT [application_number, product_number]) AS products
    FROM active_products
    WHERE upper(appl_type) = 'N' AND ingredient <> '' AND length(name) >= 5
    GROUP BY name
),
shortened AS (
    SELECT name, position, left(name, position - 1) || substr(name, position + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS position FROM names)
),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b
    FROM shortened a JOIN shortened b USING (position, rest)
    WHERE a.name < b.name
    UNION
    SELECT least(name, rest), greatest(name, rest) FROM shortened WHERE rest IN (SELECT name FROM names)
)
SELECT name_a, name_b, a.products AS products_a, b.products AS products_b
FROM pairs JOIN names a ON a.name = name_a JOIN names b ON b.name = name_b
WHERE NOT list_has_any(a.ingredients, b.ingredients)
