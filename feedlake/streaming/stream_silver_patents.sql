SELECT * EXCLUDE (landed_at) FROM earlier_patents WHERE product_number IS NOT NULL
