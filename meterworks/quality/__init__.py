"""Data quality checks for invalid or missing data in a delivery or the store."""
