"""Data quality checks and reports on their results."""
