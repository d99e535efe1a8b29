"""Data quality checks on the raw feeds, for review before a load."""
