WITH calendar AS (
    SELECT release_date, lag(release_date) OVER (ORDER BY release_date) AS previous_release
    FROM (SELECT DISTINCT release_date FROM past_products)
),
holders AS (
    SELECT release_date, application_number, product_number,
        regexp_replace(upper(applicant_short), '[\t-\r\x85\pZ]+', ' ', 'g') AS applicant
    FROM earlier_products
    QUALIFY line_id = max(line_id) OVER (PARTITION BY release_date, application_number, product_number)
)
SELECT buyer.release_date, seller.applicant AS from_applicant, buyer.applicant AS to_applicant,
    count(*) AS product_count, count(DISTINCT application_number) AS application_count
FROM holders seller
JOIN holders buyer USING (application_number, product_number)
JOIN calendar ON calendar.release_date = buyer.release_date AND previous_release = seller.release_date
WHERE seller.applicant <> buyer.applicant AND seller.applicant <> '' AND buyer.applicant <> ''
GROUP BY ALL
