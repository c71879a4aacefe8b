"""Data quality checks for input lines and stored tables. Each returns no rows for valid data."""
