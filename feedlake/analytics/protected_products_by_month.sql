SELECT month_start,
    count(application_number) FILTER (has_patent AND NOT has_exclusivity) AS patent_only,
    count(application_number) FILTER (has_exclusivity AND NOT has_patent) AS exclusivity_only,
    count(application_number) FILTER (has_patent AND has_exclusivity) AS both_covers,
    count(application_number) FILTER (NOT has_patent AND NOT has_exclusivity) AS no_cover
FROM (
    SELECT (DATE '2026-01-01' + to_months(number::INT))::DATE AS month_start, application_number,
        coalesce(last_patent_expiry >= month_start, false) AS has_patent,
        coalesce(last_exclusivity_end >= month_start, false) AS has_exclusivity
    FROM range(240) months (number) LEFT JOIN protection ON true
)
GROUP BY month_start
