SELECT extension.application_number, extension.product_number, left(extension.patent_number, -4) AS base_patent,
    count(base.line_id) > 0 AS has_base,
    max(base.patent_expiry_date) AS base_expiry, max(extension.patent_expiry_date) AS extended_expiry,
    (extended_expiry - base_expiry)::INT AS days_added
FROM patents extension
LEFT JOIN patents base ON base.application_number = extension.application_number
    AND base.product_number = extension.product_number AND base.patent_number || '*PED' = extension.patent_number
WHERE ends_with(extension.patent_number, '*PED') AND extension.product_number IS NOT NULL
GROUP BY extension.application_number, extension.product_number, extension.patent_number
