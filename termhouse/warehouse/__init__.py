"""The star schema: dimensions, facts, rollups and their incremental refresh."""
