WITH standings AS (
    SELECT application_number, product_number, release_date, upper(arg_max(marketing_status, line_id)) AS status
    FROM earlier_products
    GROUP BY ALL
),
steps AS (
    SELECT release_date, lead(release_date) OVER (ORDER BY release_date) AS next_release
    FROM (SELECT DISTINCT release_date FROM past_products)
    QUALIFY next_release IS NOT NULL
),
was AS (SELECT standings.* REPLACE (next_release AS release_date) FROM standings JOIN steps USING (release_date)),
now AS (FROM standings WHERE release_date IN (SELECT next_release FROM steps))
SELECT *, product_count / sum(product_count) OVER (PARTITION BY release_date, from_status) AS share
FROM (
    SELECT release_date, coalesce(was.status, 'absent') AS from_status, coalesce(now.status, 'absent') AS to_status,
        count(*) AS product_count
    FROM was FULL JOIN now USING (application_number, product_number, release_date)
    GROUP BY ALL
)
