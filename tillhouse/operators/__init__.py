"""Domain-agnostic DataFrame operators: versioning, merges, joins, data quality checks and graph algorithms."""
