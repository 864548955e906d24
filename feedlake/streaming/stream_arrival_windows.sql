SELECT time_bucket(INTERVAL 6 HOURS, make_timestamp(epoch_us(landed_at))) AS window_start,
    count(*) AS row_count, count(DISTINCT line_id) AS line_count,
    count(DISTINCT line_id) FILTER (epoch(landed_at) - epoch(release_date) >= 86400) AS late_lines,
    count(DISTINCT line_id) FILTER (appl_no || product_no || patent_no IS NULL) AS unusable_lines
FROM past_patents
GROUP BY window_start
