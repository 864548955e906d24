WITH lengths AS (SELECT doc_text, count(*) AS length FROM search_terms GROUP BY doc_text),
hits AS (
    SELECT doc_text, count(*) AS repeats, count(*) OVER (PARTITION BY term) AS holders
    FROM search_terms
    WHERE term IN ('sodium', 'acetate', 'xr')
    GROUP BY doc_text, term
),
scores AS (
    SELECT doc_text,
        sum(
            ln(1 + ((SELECT count(*) FROM lengths) - holders + 0.5) / (holders + 0.5)) * 2.2 * repeats
            / (repeats + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM lengths)))
        ) AS score
    FROM hits JOIN lengths USING (doc_text)
    GROUP BY doc_text
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, doc_text)::INT AS position, doc_text, score
FROM scores
QUALIFY position <= 100
