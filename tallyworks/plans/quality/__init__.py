"""Data quality checks for the raw extracts of all domains."""
