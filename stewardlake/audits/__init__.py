"""Data quality checks to run on source data before a load."""
