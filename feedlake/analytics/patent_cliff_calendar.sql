WITH taken AS (SELECT *, year(protected_until)::INT AS loss_year FROM protection WHERE year(protected_until) >= 2026)
SELECT loss_year, count(*) AS product_count, count(DISTINCT application_number) AS application_count,
    (SELECT count(*) FROM taken later WHERE later.loss_year > taken.loss_year) AS still_protected,
    (SELECT count(*) FROM taken lost WHERE lost.loss_year <= taken.loss_year) / (SELECT count(*) FROM taken)
        AS lost_share
FROM taken
GROUP BY loss_year
