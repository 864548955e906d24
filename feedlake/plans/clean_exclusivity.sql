SELECT * EXCLUDE (line_id) FROM exclusivity
