WITH listed AS (
    SELECT line_id, application_number, product_number,
        list_filter(
            regexp_split_to_array(upper(COLUMNS(['ingredient', 'strength'])), '[\t-\r\x85\pZ]*;[\t-\r\x85\pZ]*'),
            lambda piece: piece <> ''
        )
    FROM products
),
components AS (
    SELECT line_id, position::INT AS position, application_number, product_number, ingredient[position] AS component,
        if(len(strength) = len(ingredient), strength[position], NULL) AS strength_text,
        regexp_extract(strength_text, '^(?:EQ )?([0-9](?:[0-9,]*[0-9])?(?:\.[0-9]+)?)([A-Z]+|%)', ['amount', 'unit'])
            AS reading
    FROM (SELECT *, generate_subscripts(ingredient, 1) AS position FROM listed)
)
SELECT * EXCLUDE (reading), nullif(replace(reading.amount, ',', ''), '')::DOUBLE AS amount,
    nullif(reading.unit, '') AS unit
FROM components
