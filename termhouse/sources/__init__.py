"""Input readers and table storage: Parquet, CSV, the table store and scratch space."""
