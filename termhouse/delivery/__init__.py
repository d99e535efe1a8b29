"""Ingestion and line-by-line validation of untrusted CSV deliveries."""
