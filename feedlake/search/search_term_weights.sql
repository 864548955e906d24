WITH counted AS (
    SELECT doc_text, term, count(*)::INT AS term_count, count(*) OVER (PARTITION BY term) AS doc_count
    FROM search_terms
    GROUP BY doc_text, term
)
SELECT * EXCLUDE (raw_weight), raw_weight / sqrt(sum(raw_weight ** 2) OVER (PARTITION BY doc_text)) AS weight
FROM (
    SELECT *, term_count * (1 + ln((SELECT 1 + count(DISTINCT doc_text) FROM counted) / (1 + doc_count))) AS raw_weight
    FROM counted
)
