"""Incremental and streaming ingest of landed pages, with retracting aggregates."""
