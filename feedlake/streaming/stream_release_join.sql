SELECT p.release_date, p.line_id AS product_line_id, t.line_id AS patent_line_id, p.application_number,
    p.product_number, record_id, patent_number, patent_expiry_date
FROM earlier_products p
LEFT JOIN earlier_patents t ON t.release_date = p.release_date
    AND t.application_number = p.application_number AND t.product_number = p.product_number
    AND abs(epoch_us(t.landed_at) - epoch_us(p.landed_at)) <= 168 * 3600 * 1000000::BIGINT
WHERE marketing_status <> 'DISCN'
