"""Bronze, silver and gold tables from a regulator's drug listing feeds, and the reports built on them."""
