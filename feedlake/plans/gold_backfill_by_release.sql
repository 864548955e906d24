SELECT release_date, gold.* FROM paired_lines WHERE release_date IS NOT NULL AND gold.marketing_status <> 'DISCN'
