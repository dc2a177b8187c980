"""Structured Streaming: continuous ingest, the live board and snapshot dedup."""
