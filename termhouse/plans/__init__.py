"""End-to-end pipelines that process the feeds through every layer."""
