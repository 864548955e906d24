WITH listings AS (
    SELECT application_number, product_number, patent_number, release_date,
        max(patent_expiry_date) AS expiry, bool_or(is_delisted) AS is_flagged
    FROM earlier_patents
    WHERE product_number IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT release_date, lead(release_date) OVER (ORDER BY release_date) AS next_release
    FROM (SELECT DISTINCT release_date FROM past_patents)
    QUALIFY next_release IS NOT NULL
),
was AS (SELECT listings.* REPLACE (next_release AS release_date) FROM listings JOIN steps USING (release_date)),
now AS (FROM listings WHERE release_date IN (SELECT next_release FROM steps))
FROM (
    SELECT application_number, product_number, patent_number, release_date,
        unnest([
            if(was.is_flagged IS NULL, 'added', NULL),
            if(now.is_flagged IS NULL, 'removed', NULL),
            if(was.expiry <> now.expiry, 'expiry_moved', NULL),
            if(now.is_flagged > was.is_flagged, 'flag_set', NULL),
            if(now.is_flagged < was.is_flagged, 'flag_cleared', NULL)
        ]) AS event,
        was.expiry AS old_expiry, now.expiry AS new_expiry
    FROM was FULL JOIN now USING (application_number, product_number, patent_number, release_date)
)
WHERE event IS NOT NULL
