SELECT * EXCLUDE (line_id) FROM patents
