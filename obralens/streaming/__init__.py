"""Incremental ingest: the bronze step applied to CSV deliveries as they land."""
