"""The operational layer: cleans the feeds, then loads and maintains the eight tables."""
