WITH lines AS (SELECT 'past_' || kind AS table_name, * FROM trimmed WHERE release_date IS NOT NULL),
expected AS (
    SELECT unnest(['past_products', 'past_patents', 'past_exclusivity']) AS table_name, release_date
    FROM (SELECT DISTINCT release_date FROM lines)
)
SELECT *, line_count / nullif(lag(line_count) OVER (PARTITION BY table_name ORDER BY release_date), 0) AS growth
FROM (
    SELECT table_name, release_date, count(DISTINCT line_id) AS line_count, count(line_id) - line_count AS resent_rows,
        count(DISTINCT line_id) FILTER (epoch(landed_at) - epoch(release_date) >= 86400) AS late_lines,
        make_timestamp(epoch_us(max(landed_at))) AS last_landed_at
    FROM expected LEFT JOIN lines USING (table_name, release_date)
    GROUP BY table_name, release_date
)
