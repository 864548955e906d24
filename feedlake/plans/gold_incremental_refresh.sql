SELECT gold.*, copies_change
FROM (
    SELECT gold, sum(if(release_date IS NULL, 1, -1))::BIGINT AS copies_change
    FROM paired_lines
    WHERE gold.marketing_status <> 'DISCN'
        AND (release_date IS NULL OR release_date = (SELECT max(release_date) FROM past_products))
    GROUP BY gold
)
WHERE copies_change <> 0
