"""Data quality reports on issues that permissive parsing and cleaning would otherwise hide."""
