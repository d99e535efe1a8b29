"""Schema definitions for the input feeds and stored tables."""
