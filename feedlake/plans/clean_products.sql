SELECT * EXCLUDE (line_id, df_route, appl_type, applicant_full_name) FROM products
