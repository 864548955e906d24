SELECT gold.* FROM paired_lines WHERE release_date IS NULL AND gold.marketing_status <> 'DISCN'
