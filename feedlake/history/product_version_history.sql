WITH releases AS (
    SELECT release_date, row_number() OVER in_order AS release_no, lead(release_date) OVER in_order AS next_release
    FROM (SELECT DISTINCT release_date FROM past_products)
    WINDOW in_order AS (ORDER BY release_date)
),
standings AS (
    SELECT application_number, product_number, releases.*,
        struct_pack(trade_name, applicant_short, strength, te_code, is_rld, marketing_status) AS state
    FROM earlier_products JOIN releases USING (release_date)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY application_number, product_number, release_date)
),
versions AS (
    SELECT application_number, product_number, state, min(release_date) AS valid_from,
        last(next_release ORDER BY release_date) AS valid_to
    FROM (
        SELECT *,
            release_no - row_number() OVER (PARTITION BY application_number, product_number, state ORDER BY release_no)
                AS run
        FROM standings
    )
    GROUP BY application_number, product_number, state, run
)
SELECT application_number, product_number,
    row_number() OVER (PARTITION BY application_number, product_number ORDER BY valid_from)::INT AS version_no,
    valid_from, valid_to, state.*
FROM versions
